-- Numeric fields whose JSON value is not a number (integer fields: not a whole number).
WITH usable AS (
    SELECT *
    FROM api_pages
    WHERE http_status = 200 AND coalesce(json_valid(body), false)
        AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.list') = 'ARRAY', false) ELSE false END
),
recs AS (
    SELECT u.request_id, u.endpoint, u.req_start, u.req_end, CAST(g.pos AS INTEGER) AS pos,
        json_extract(u.body, '$.list[' || g.pos || ']') AS rec
    FROM usable AS u, LATERAL (SELECT unnest(range(CAST(json_array_length(u.body, '$.list') AS BIGINT))) AS pos) AS g
),
fields AS (
    SELECT * FROM (VALUES
        ('weather', 'dt', '$.dt', true), ('weather', 'main.temp', '$.main.temp', false),
        ('weather', 'main.feels_like', '$.main.feels_like', false), ('weather', 'main.temp_min', '$.main.temp_min', false),
        ('weather', 'main.temp_max', '$.main.temp_max', false), ('weather', 'main.pressure', '$.main.pressure', true),
        ('weather', 'main.humidity', '$.main.humidity', true), ('weather', 'wind.speed', '$.wind.speed', false),
        ('weather', 'wind.deg', '$.wind.deg', true), ('weather', 'wind.gust', '$.wind.gust', false),
        ('weather', 'clouds.all', '$.clouds.all', true), ('weather', 'rain.1h', '$.rain."1h"', false),
        ('air_pollution', 'dt', '$.dt', true), ('air_pollution', 'main.aqi', '$.main.aqi', true),
        ('air_pollution', 'components.co', '$.components.co', false), ('air_pollution', 'components.no', '$.components.no', false),
        ('air_pollution', 'components.no2', '$.components.no2', false), ('air_pollution', 'components.o3', '$.components.o3', false),
        ('air_pollution', 'components.so2', '$.components.so2', false), ('air_pollution', 'components.pm2_5', '$.components.pm2_5', false),
        ('air_pollution', 'components.pm10', '$.components.pm10', false), ('air_pollution', 'components.nh3', '$.components.nh3', false)
    ) AS f(endpoint, field, json_path, whole)
),
checked AS (
    SELECT r.request_id, r.pos, f.field, f.whole, json_type(r.rec, f.json_path) AS kind,
        json_extract(r.rec, f.json_path) AS v
    FROM recs AS r JOIN fields AS f ON r.endpoint = f.endpoint
)
SELECT request_id, pos, field, CAST(v AS VARCHAR) AS value
FROM checked
WHERE kind IS NOT NULL AND kind <> 'NULL'
    AND CASE
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true
        WHEN whole AND kind = 'DOUBLE' THEN CAST(v AS DOUBLE) <> floor(CAST(v AS DOUBLE))
        ELSE false
    END
