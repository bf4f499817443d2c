WITH air_pollution_parsed AS (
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
)
SELECT * FROM air_pollution_parsed
