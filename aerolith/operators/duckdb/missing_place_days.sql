-- Days without a reading strictly between a place's first and last day.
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
span AS (SELECT endpoint, location, min(day) AS lo, max(day) AS hi FROM h GROUP BY endpoint, location),
calendar AS (
    SELECT endpoint, location, CAST(d AS DATE) AS day
    FROM span, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d)
)
SELECT c.endpoint, c.location, c.day FROM calendar AS c
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.endpoint = c.endpoint AND h.location = c.location AND h.day = c.day)
