-- Window still to fetch per endpoint and place, as of 2026-01-10 (end 2026-01-09).
WITH history AS (
    SELECT 'weather' AS endpoint, path FROM weather_hourly
    UNION ALL SELECT 'air_pollution', path FROM air_hourly
),
h AS (
    SELECT endpoint, regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location,
        TRY_CAST(NULLIF(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 2), '') AS DATE) AS folder_day
    FROM history
),
last AS (SELECT endpoint, location, max(folder_day) AS last_day FROM h GROUP BY endpoint, location),
places AS (
    SELECT location FROM h
    UNION SELECT lower(replace(name, ' ', '_')) FROM place_list WHERE name IS NOT NULL
),
pairs AS (SELECT e.endpoint, p.location FROM places AS p, (VALUES ('weather'), ('air_pollution')) AS e(endpoint)),
starts AS (
    SELECT pairs.endpoint, pairs.location,
        coalesce(last.last_day + 1, (SELECT min(last_day) FROM last) + 1) AS s
    FROM pairs LEFT JOIN last USING (endpoint, location)
)
SELECT endpoint, location, CAST(epoch(s) AS BIGINT) AS req_start,
    CAST(epoch(DATE '2026-01-09') AS BIGINT) + 86399 AS req_end
FROM starts WHERE s <= DATE '2026-01-09'
