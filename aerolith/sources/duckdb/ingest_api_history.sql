-- One raw record per (endpoint, coordinates, dt): the copy from the latest response, with its place.
WITH usable AS (
    SELECT *
    FROM api_pages
    WHERE http_status = 200 AND coalesce(json_valid(body), false)
        AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.list') = 'ARRAY', false) ELSE false END
),
recs AS (
    SELECT u.request_id, u.endpoint, u.req_start, u.req_end, CAST(g.pos AS INTEGER) AS pos,
        json_extract(u.body, '$.list[' || g.pos || ']') AS rec
    FROM usable AS u, LATERAL (SELECT unnest(range(CAST(json_array_length(u.body, '$.list') AS BIGINT))) AS pos) AS g
),
hits AS (
    SELECT lower(trim(q)) AS qkey, min(struct_pack(name := name, lat := lat, lon := lon)) AS hit
    FROM geo_hits WHERE hit_rank = 1 GROUP BY lower(trim(q))
),
geocoded AS (
    SELECT
        CASE WHEN (p.lat IS NULL OR p.lon IS NULL) AND h.hit IS NOT NULL THEN struct_extract(h.hit, 'name') ELSE p.name END AS name,
        CASE WHEN (p.lat IS NULL OR p.lon IS NULL) AND h.hit IS NOT NULL THEN struct_extract(h.hit, 'lat') ELSE p.lat END AS lat,
        CASE WHEN (p.lat IS NULL OR p.lon IS NULL) AND h.hit IS NOT NULL THEN struct_extract(h.hit, 'lon') ELSE p.lon END AS lon
    FROM place_list AS p
    LEFT JOIN hits AS h
        ON (p.lat IS NULL OR p.lon IS NULL) AND lower(trim(trim(p.search_name) || ',' || trim(p.country_code))) = h.qkey
),
places AS (
    SELECT DISTINCT lower(replace(name, ' ', '_')) AS location, lat, lon
    FROM geocoded WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
slugs AS (SELECT lat, lon, min(location) AS location FROM places GROUP BY lat, lon),
versions AS (
    SELECT u.endpoint, u.lat, u.lon, u.received_at, u.request_id, r.rec,
        CASE WHEN json_type(r.rec, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r.rec, '$.dt') AS BIGINT) END AS dt
    FROM recs AS r JOIN usable AS u ON r.request_id = u.request_id
),
latest AS (
    SELECT endpoint, lat, lon, dt,
        arg_max(struct_pack(request_id := request_id, n_fields := CAST(len(json_keys(rec)) AS INTEGER)),
                struct_pack(t := received_at, r := request_id)) AS b
    FROM versions WHERE dt IS NOT NULL
    GROUP BY endpoint, lat, lon, dt
)
SELECT l.endpoint, l.lat, l.lon, s.location, l.dt, CAST(make_timestamp(l.dt * 1000000) AS DATE) AS day,
    struct_extract(l.b, 'request_id') AS request_id, struct_extract(l.b, 'n_fields') AS n_fields,
    'SkyData' AS source, 'SkyData-2026-01-01T06:00:00' AS ingestion_id, TIMESTAMP '2026-01-01 06:00:00' AS ingested_at
FROM latest AS l LEFT JOIN slugs AS s ON l.lat = s.lat AND l.lon = s.lon
