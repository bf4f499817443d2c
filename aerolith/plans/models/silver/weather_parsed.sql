-- Typed weather readings: renamed fields, Celsius temperatures, reading time, place and reading key.
-- Reads bronze `weather` (all text). Casts are ANSI, so text that is not a number fails the run.
SELECT
    CAST(clouds__all AS INT) AS clouds,
    CAST(main__humidity AS INT) AS humidity,
    CAST(main__pressure AS INT) AS pressure,
    source,
    CAST(wind__deg AS INT) AS degrees,
    CAST(wind__gust AS DOUBLE) AS wind_gusts,
    CAST(wind__speed AS DOUBLE) AS wind_speed,
    CAST(rain__1h AS DOUBLE) AS rain,
    CAST(ingested_at AS TIMESTAMP_NTZ) AS ingested_at,
    ingestion_id,
    staged_id,
    CAST(staged_at AS TIMESTAMP_NTZ) AS staged_at,
    path AS file_path,
    CAST(main__feels_like AS DOUBLE) - 273.15 AS temperature_feels_like,
    CAST(main__temp AS DOUBLE) - 273.15 AS avg_temperature,
    CAST(main__temp_max AS DOUBLE) - 273.15 AS max_temperature,
    CAST(main__temp_min AS DOUBLE) - 273.15 AS min_temperature,
    timestampadd(SECOND, CAST(dt AS BIGINT), TIMESTAMP_NTZ'1970-01-01 00:00:00') AS recorded_at,
    regexp_replace(substring_index(path, '/', -1), '[.]json$', '') AS location,
    location || '-' || CAST(CAST(dt AS BIGINT) AS STRING) AS weather_id
FROM weather
