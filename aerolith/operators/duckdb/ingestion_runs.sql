-- One row per endpoint and ingestion run.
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
SELECT endpoint, ingestion_id, count(*) AS records, count(DISTINCT path) AS files, count(DISTINCT location) AS places,
    min(dt) AS first_dt, max(dt) AS last_dt, min(CAST(ingested_at AS TIMESTAMP)) AS started_at, max(CAST(ingested_at AS TIMESTAMP)) AS finished_at
FROM h GROUP BY endpoint, ingestion_id
