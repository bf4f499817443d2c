-- Typed air-pollution readings with reading time, place and key.
SELECT
    CAST(components__co AS DOUBLE) AS co,
    CAST(components__nh3 AS DOUBLE) AS nh3,
    CAST(components__no AS DOUBLE) AS no,
    CAST(components__no2 AS DOUBLE) AS no2,
    CAST(components__o3 AS DOUBLE) AS o3,
    CAST(components__pm10 AS DOUBLE) AS pm10,
    CAST(components__pm2_5 AS DOUBLE) AS pm2_5,
    CAST(components__so2 AS DOUBLE) AS so2,
    CAST(main__aqi AS INT) AS air_quality_index,
    path AS file_path,
    source,
    ingestion_id,
    CAST(ingested_at AS TIMESTAMP_NTZ) AS ingested_at,
    staged_id,
    CAST(staged_at AS TIMESTAMP_NTZ) AS staged_at,
    timestampadd(SECOND, CAST(dt AS BIGINT), TIMESTAMP_NTZ'1970-01-01 00:00:00') AS recorded_at,
    regexp_replace(substring_index(path, '/', -1), '[.]json$', '') AS location,
    location || '-' || CAST(CAST(dt AS BIGINT) AS STRING) AS air_pollution_id
FROM air_pollution
