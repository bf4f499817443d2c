-- Typed air-pollution records of usable responses; fields that are not numbers are NULL.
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
        CASE WHEN json_type(rec, '$.main.aqi') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.main.aqi') = 'DOUBLE' AND CAST(json_extract(rec, '$.main.aqi') AS DOUBLE) = floor(CAST(json_extract(rec, '$.main.aqi') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.main.aqi') AS DOUBLE) AS INTEGER) END AS aqi
,
        CASE WHEN json_type(rec, '$.components.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.co') AS DOUBLE) END AS co
,
        CASE WHEN json_type(rec, '$.components.no') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.no') AS DOUBLE) END AS no
,
        CASE WHEN json_type(rec, '$.components.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.no2') AS DOUBLE) END AS no2
,
        CASE WHEN json_type(rec, '$.components.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.o3') AS DOUBLE) END AS o3
,
        CASE WHEN json_type(rec, '$.components.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.so2') AS DOUBLE) END AS so2
,
        CASE WHEN json_type(rec, '$.components.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.pm2_5') AS DOUBLE) END AS pm2_5
,
        CASE WHEN json_type(rec, '$.components.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.pm10') AS DOUBLE) END AS pm10
,
        CASE WHEN json_type(rec, '$.components.nh3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.components.nh3') AS DOUBLE) END AS nh3

FROM recs WHERE endpoint = 'air_pollution'
