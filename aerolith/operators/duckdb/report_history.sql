-- The daily report computed anew for every date on which rows of a place-day arrived.
WITH w AS (
    SELECT regexp_replace(string_split(path, '/')[-1], '[.]json$', '') AS location, dt,
           DATE '1970-01-01' + CAST(floor(dt / 86400.0) AS INTEGER) AS recorded_day,
           CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS arrived,
           main['temp'] - 273.15 AS temperature, rain['1h'] AS rain
    FROM weather_hourly
),
a AS (
    SELECT regexp_replace(string_split(path, '/')[-1], '[.]json$', '') AS location, dt,
           DATE '1970-01-01' + CAST(floor(dt / 86400.0) AS INTEGER) AS recorded_day,
           CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS arrived,
           components['pm2_5'] AS pm2_5, main['aqi'] AS aqi
    FROM air_hourly
),
versions AS (
    SELECT location, recorded_day, arrived AS version_date FROM w
    UNION
    SELECT location, recorded_day, arrived FROM a
),
reports AS (
    SELECT v.location, v.recorded_day, v.version_date, avg(w.temperature) AS avg_temperature, sum(w.rain) AS rain,
           max(w.rain) AS max_rain, avg(a.pm2_5) AS pm2_5, avg(a.aqi) AS air_quality_index
    FROM versions AS v
    JOIN w ON w.location = v.location AND w.recorded_day = v.recorded_day AND w.arrived <= v.version_date
    LEFT JOIN a ON a.location = w.location AND a.dt = w.dt AND a.arrived <= v.version_date
    GROUP BY ALL
)
SELECT location, recorded_day, version_date,
       lead(version_date) OVER (PARTITION BY location, recorded_day ORDER BY version_date) AS next_date,
       avg_temperature, rain, max_rain, pm2_5, air_quality_index
FROM reports
