-- Hours with a reading per endpoint, place and UTC day.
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
)
SELECT endpoint, location, day, CAST(count(DISTINCT floor(dt / 3600)) AS INTEGER) AS hours_present,
    CAST(24 - count(DISTINCT floor(dt / 3600)) AS INTEGER) AS missing_hours, count(*) AS readings
FROM h GROUP BY endpoint, location, day
