-- Every hour between the first and last reading of a measure, with the readings just before and after it.
WITH raw AS (
    SELECT path, dt, ingested_at, ingestion_id, 'temp' AS measure, CAST(main['temp'] AS DOUBLE) AS value FROM weather_hourly
    UNION ALL
    SELECT path, dt, ingested_at, ingestion_id, 'pressure', CAST(main['pressure'] AS DOUBLE) FROM weather_hourly
    UNION ALL
    SELECT path, dt, ingested_at, ingestion_id, 'pm2_5', CAST(components['pm2_5'] AS DOUBLE) FROM air_hourly
),
readings AS (
    SELECT regexp_replace(string_split(path, '/')[-1], '[.]json$', '') AS location, measure, dt, value
    FROM raw
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY regexp_replace(string_split(path, '/')[-1], '[.]json$', ''), measure, dt
        ORDER BY CAST(ingested_at AS TIMESTAMP) DESC, ingestion_id DESC, value DESC) = 1
),
grid AS (
    SELECT location, measure,
           unnest(range(CAST(ceil(min(dt) / 3600.0) AS BIGINT) * 3600, max(dt) + 1, 3600)) AS ts
    FROM readings
    GROUP BY location, measure
),
around AS (
    SELECT g.location, g.measure, g.ts, b.dt AS dt0, b.value AS v0, a.dt AS dt1, a.value AS v1
    FROM grid AS g
    ASOF JOIN readings AS b ON g.location = b.location AND g.measure = b.measure AND g.ts >= b.dt
    ASOF JOIN readings AS a ON g.location = a.location AND g.measure = a.measure AND g.ts <= a.dt
),
filled AS (
    SELECT location, measure, ts, dt0 = ts AS exact,
           CASE WHEN dt0 = ts THEN v0 ELSE v0 + (v1 - v0) * (ts - dt0) / (dt1 - dt0) END AS value
    FROM around
    WHERE dt0 = ts OR dt1 - dt0 <= 6 * 3600
)
SELECT location, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts) AS hour,
       max(value) FILTER (measure = 'temp') AS temp,
       max(value) FILTER (measure = 'pressure') AS pressure,
       max(value) FILTER (measure = 'pm2_5') AS pm2_5,
       CAST(count(*) FILTER (exact) AS INTEGER) AS measured
FROM filled
GROUP BY location, ts
