-- Keys recorded more than once, with copies, distinct versions (ignoring path and audit fields) and runs.
WITH w AS (
    SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location, dt, ingestion_id,
        struct_pack(dt := dt, main := main, wind := wind, clouds := clouds, rain := rain, weather := weather,
                    source := source) AS payload
    FROM weather_hourly
),
a AS (
    SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location, dt, ingestion_id,
        struct_pack(main := main, components := components, dt := dt, source := source) AS payload
    FROM air_hourly
)
SELECT 'weather' AS endpoint, location, dt, count(*) AS copies, count(DISTINCT payload) AS versions,
    count(DISTINCT ingestion_id) AS runs
FROM w GROUP BY location, dt HAVING count(*) > 1
UNION ALL
SELECT 'air_pollution', location, dt, count(*), count(DISTINCT payload), count(DISTINCT ingestion_id)
FROM a GROUP BY location, dt HAVING count(*) > 1
