-- Records per Europe/Madrid day, and those filed under another folder day.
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
z AS (SELECT *, CAST(timezone('Europe/Madrid', to_timestamp(dt)) AS DATE) AS local_day FROM h)
SELECT endpoint, location, local_day AS day, count(*) AS records, count(*) FILTER (WHERE folder_day IS DISTINCT FROM local_day) AS misfiled
FROM z GROUP BY endpoint, location, local_day
