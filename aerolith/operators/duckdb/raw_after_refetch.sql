-- Latest run per place-day folder, rows kept and replaced.
WITH history AS (
    SELECT 'weather' AS endpoint, path, dt, ingestion_id, ingested_at FROM weather_hourly
    UNION ALL
    SELECT 'air_pollution' AS endpoint, path, dt, ingestion_id, ingested_at FROM air_hourly
),
h AS (
    SELECT
        *,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location,
        TRY_CAST(NULLIF(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 2), '') AS DATE) AS folder_day,
        CAST(make_timestamp(dt * 1000000) AS DATE) AS day
    FROM history
),
latest AS (
    SELECT endpoint, location, folder_day, arg_max(ingestion_id, struct_pack(t := CAST(ingested_at AS TIMESTAMP), i := ingestion_id)) AS latest_run
    FROM h GROUP BY endpoint, location, folder_day
)
SELECT h.endpoint, h.location, h.folder_day AS day, l.latest_run,
    count(*) FILTER (WHERE h.ingestion_id = l.latest_run) AS kept, count(*) FILTER (WHERE h.ingestion_id <> l.latest_run) AS dropped
FROM h JOIN latest AS l ON h.endpoint = l.endpoint AND h.location = l.location AND h.folder_day IS NOT DISTINCT FROM l.folder_day
GROUP BY h.endpoint, h.location, h.folder_day, l.latest_run
