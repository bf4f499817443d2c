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
conditions AS (
    SELECT
        CAST(struct_extract(c, 'id') AS VARCHAR) AS weather_id,
        struct_extract(c, 'main') AS weather_name,
        struct_extract(c, 'description') AS weather_description,
        struct_extract(c, 'icon') AS icon,
        w.path || '-' || CAST(w.dt AS VARCHAR) AS path_and_dt,
        'manual-run' AS staged_id,
        TIMESTAMP '2026-01-01 06:00:00' AS staged_at,
        w.loc AS location,
        CAST(w.dt AS VARCHAR) AS dt,
        w.loc || '-' || CAST(w.dt AS VARCHAR) AS parent_id
    FROM (
        SELECT *, regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS loc FROM weather_hourly
    ) AS w, unnest(w.weather) AS t(c)
),
collapsed AS (
    SELECT parent_id, max(weather_name) AS weather_name, max(weather_description) AS weather_description
    FROM conditions
    GROUP BY parent_id
),
weather_rich AS (
    SELECT
        w.weather_id, w.location, w.recorded_at, w.clouds, w.temperature_feels_like, w.avg_temperature,
        w.max_temperature, w.min_temperature, w.humidity, w.pressure, w.degrees, w.wind_gusts, w.wind_speed,
        w.rain, c.weather_name, c.weather_description
    FROM weather_parsed AS w
    LEFT JOIN collapsed AS c ON w.weather_id = c.parent_id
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
daily AS (
    SELECT
        w.location,
        CAST(w.recorded_at AS DATE) AS recorded_day,
        avg(w.clouds) AS clouds,
        avg(w.temperature_feels_like) AS temperature_feels_like,
        avg(w.avg_temperature) AS avg_temperature,
        max(w.max_temperature) AS max_temperature,
        min(w.min_temperature) AS min_temperature,
        avg(w.humidity) AS humidity,
        avg(w.pressure) AS pressure,
        avg(w.degrees) AS degrees,
        avg(w.wind_gusts) AS wind_gusts,
        avg(w.wind_speed) AS wind_speed,
        sum(w.rain) AS rain,
        max(w.rain) AS max_rain,
        avg(a.co) AS co, avg(a.nh3) AS nh3, avg(a.no) AS no, avg(a.no2) AS no2, avg(a.o3) AS o3,
        avg(a.pm10) AS pm10, avg(a.pm2_5) AS pm2_5, avg(a.so2) AS so2,
        avg(a.air_quality_index) AS air_quality_index
    FROM weather_rich AS w
    LEFT JOIN air_pollution_parsed AS a ON w.weather_id = a.air_pollution_id
    GROUP BY w.location, CAST(w.recorded_at AS DATE)
)
SELECT * FROM daily
