WITH weather_parsed AS (
    SELECT
        struct_extract(clouds, 'all') AS clouds,
        struct_extract(main, 'humidity') AS humidity,
        struct_extract(main, 'pressure') AS pressure,
        source,
        struct_extract(wind, 'deg') AS degrees,
        struct_extract(wind, 'gust') AS wind_gusts,
        struct_extract(wind, 'speed') AS wind_speed,
        struct_extract(rain, '1h') AS rain,
        CAST(ingested_at AS TIMESTAMP) AS ingested_at,
        ingestion_id,
        'manual-run' AS staged_id,
        TIMESTAMP '2026-01-01 06:00:00' AS staged_at,
        path AS file_path,
        struct_extract(main, 'feels_like') - 273.15 AS temperature_feels_like,
        struct_extract(main, 'temp') - 273.15 AS avg_temperature,
        struct_extract(main, 'temp_max') - 273.15 AS max_temperature,
        struct_extract(main, 'temp_min') - 273.15 AS min_temperature,
        make_timestamp(dt * 1000000) AS recorded_at,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') || '-' || CAST(dt AS VARCHAR) AS weather_id
    FROM weather_hourly
)
SELECT location, count(*) AS recordings, min(recorded_at) AS first_at, max(recorded_at) AS last_at FROM weather_parsed GROUP BY location
