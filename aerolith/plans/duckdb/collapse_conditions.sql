WITH conditions AS (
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
)
SELECT * FROM collapsed
