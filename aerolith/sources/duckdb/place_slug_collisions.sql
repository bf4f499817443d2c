-- Slugs shared by two or more distinct place names, after geocoding.
WITH hits AS (
    SELECT lower(trim(q)) AS qkey, min(struct_pack(name := name, lat := lat, lon := lon)) AS hit
    FROM geo_hits WHERE hit_rank = 1 GROUP BY lower(trim(q))
),
geocoded AS (
    SELECT CASE WHEN (p.lat IS NULL OR p.lon IS NULL) AND h.hit IS NOT NULL THEN struct_extract(h.hit, 'name') ELSE p.name END AS name
    FROM place_list AS p
    LEFT JOIN hits AS h
        ON (p.lat IS NULL OR p.lon IS NULL) AND lower(trim(trim(p.search_name) || ',' || trim(p.country_code))) = h.qkey
)
SELECT lower(replace(name, ' ', '_')) AS slug, list_sort(list(DISTINCT name)) AS names
FROM geocoded WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT name) >= 2
