-- Place list completed from the first geocoder hit for entries lacking coordinates.
WITH hits AS (
    SELECT lower(trim(q)) AS qkey, min(struct_pack(name := name, lat := lat, lon := lon)) AS hit
    FROM geo_hits WHERE hit_rank = 1 GROUP BY lower(trim(q))
),
keyed AS (
    SELECT *, (lat IS NULL OR lon IS NULL) AS lacking,
        CASE WHEN lat IS NULL OR lon IS NULL THEN lower(trim(trim(search_name) || ',' || trim(country_code))) END AS qkey
    FROM place_list
),
joined AS (
    SELECT k.*, h.hit, (k.lacking AND h.hit IS NOT NULL) AS took FROM keyed AS k LEFT JOIN hits AS h ON k.qkey = h.qkey
)
SELECT
    search_name,
    CASE WHEN took THEN struct_extract(hit, 'name') ELSE name END AS name,
    country_code,
    CASE WHEN took THEN struct_extract(hit, 'lat') ELSE lat END AS lat,
    CASE WHEN took THEN struct_extract(hit, 'lon') ELSE lon END AS lon,
    lower(replace(CASE WHEN took THEN struct_extract(hit, 'name') ELSE name END, ' ', '_')) AS slug,
    took AS geocoded
FROM joined
