-- Lateness of raw readings in hours (threshold 48).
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
SELECT endpoint, location, day, count(*) AS records,
    count(*) FILTER (WHERE (epoch_us(CAST(ingested_at AS TIMESTAMP)) - dt * 1000000) / 3.6e9 > 48) AS late,
    max((epoch_us(CAST(ingested_at AS TIMESTAMP)) - dt * 1000000) / 3.6e9) AS max_lag_hours
FROM h GROUP BY endpoint, location, day
