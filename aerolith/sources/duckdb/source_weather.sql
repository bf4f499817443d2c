-- Typed weather records of usable weather responses; fields that are not numbers are NULL.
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
)
SELECT
    request_id,
    pos,
        CASE WHEN json_type(rec, '$.dt') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.dt') = 'DOUBLE' AND CAST(json_extract(rec, '$.dt') AS DOUBLE) = floor(CAST(json_extract(rec, '$.dt') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.dt') AS DOUBLE) AS BIGINT) END AS dt
,
        CASE WHEN json_type(rec, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.main.temp') AS DOUBLE) END AS temp
,
        CASE WHEN json_type(rec, '$.main.feels_like') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.main.feels_like') AS DOUBLE) END AS feels_like
,
        CASE WHEN json_type(rec, '$.main.temp_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.main.temp_min') AS DOUBLE) END AS temp_min
,
        CASE WHEN json_type(rec, '$.main.temp_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.main.temp_max') AS DOUBLE) END AS temp_max
,
        CASE WHEN json_type(rec, '$.main.pressure') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.main.pressure') = 'DOUBLE' AND CAST(json_extract(rec, '$.main.pressure') AS DOUBLE) = floor(CAST(json_extract(rec, '$.main.pressure') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.main.pressure') AS DOUBLE) AS INTEGER) END AS pressure
,
        CASE WHEN json_type(rec, '$.main.humidity') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.main.humidity') = 'DOUBLE' AND CAST(json_extract(rec, '$.main.humidity') AS DOUBLE) = floor(CAST(json_extract(rec, '$.main.humidity') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.main.humidity') AS DOUBLE) AS INTEGER) END AS humidity
,
        CASE WHEN json_type(rec, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.wind.speed') AS DOUBLE) END AS wind_speed
,
        CASE WHEN json_type(rec, '$.wind.deg') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.wind.deg') = 'DOUBLE' AND CAST(json_extract(rec, '$.wind.deg') AS DOUBLE) = floor(CAST(json_extract(rec, '$.wind.deg') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.wind.deg') AS DOUBLE) AS INTEGER) END AS wind_deg
,
        CASE WHEN json_type(rec, '$.wind.gust') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.wind.gust') AS DOUBLE) END AS wind_gust
,
        CASE WHEN json_type(rec, '$.clouds.all') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.clouds.all') = 'DOUBLE' AND CAST(json_extract(rec, '$.clouds.all') AS DOUBLE) = floor(CAST(json_extract(rec, '$.clouds.all') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.clouds.all') AS DOUBLE) AS INTEGER) END AS clouds
,
        CASE WHEN json_type(rec, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.rain."1h"') AS DOUBLE) END AS rain_1h
,
        CAST(CASE WHEN json_type(rec, '$.weather') = 'ARRAY' THEN json_array_length(rec, '$.weather') ELSE 0 END AS INTEGER) AS conditions
FROM recs WHERE endpoint = 'weather'
