-- Requests for every listed place with a name and coordinates, both endpoints and each day of
-- 2025-12-01..2025-12-07.
WITH places AS (
    SELECT DISTINCT lower(replace(name, ' ', '_')) AS location, lat, lon
    FROM place_list WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT e.endpoint, p.location, p.lat, p.lon,
    CAST(epoch(CAST(d AS DATE)) AS BIGINT) AS req_start, CAST(epoch(CAST(d AS DATE)) AS BIGINT) + 86399 AS req_end
FROM places AS p,
    (VALUES ('weather'), ('air_pollution')) AS e(endpoint),
    unnest(generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-07', INTERVAL 1 DAY)) AS g(d)
