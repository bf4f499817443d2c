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
),
air_pollution_parsed AS (
    SELECT
        struct_extract(components, 'co') AS co,
        struct_extract(components, 'nh3') AS nh3,
        struct_extract(components, 'no') AS no,
        struct_extract(components, 'no2') AS no2,
        struct_extract(components, 'o3') AS o3,
        struct_extract(components, 'pm10') AS pm10,
        struct_extract(components, 'pm2_5') AS pm2_5,
        struct_extract(components, 'so2') AS so2,
        struct_extract(main, 'aqi') AS air_quality_index,
        path AS file_path,
        source,
        ingestion_id,
        CAST(ingested_at AS TIMESTAMP) AS ingested_at,
        'manual-run' AS staged_id,
        TIMESTAMP '2026-01-01 06:00:00' AS staged_at,
        make_timestamp(dt * 1000000) AS recorded_at,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') || '-' || CAST(dt AS VARCHAR) AS air_pollution_id
    FROM air_hourly
),
keys AS (SELECT DISTINCT weather_id FROM weather_parsed)
SELECT a.location, CAST(a.recorded_at AS DATE) AS day, count(*) FILTER (WHERE k.weather_id IS NULL) AS orphans, count(*) AS records
FROM air_pollution_parsed AS a LEFT JOIN keys AS k ON a.air_pollution_id = k.weather_id
GROUP BY a.location, CAST(a.recorded_at AS DATE)
HAVING count(*) FILTER (WHERE k.weather_id IS NULL) > 0
