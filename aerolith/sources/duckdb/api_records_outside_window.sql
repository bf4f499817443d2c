-- Records whose integer dt lies outside [day of req_start, req_end].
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
SELECT request_id, pos, dt FROM (
    SELECT request_id, pos, req_start, req_end,
        CASE WHEN json_type(rec, '$.dt') IN ('BIGINT', 'UBIGINT') OR (json_type(rec, '$.dt') = 'DOUBLE' AND CAST(json_extract(rec, '$.dt') AS DOUBLE) = floor(CAST(json_extract(rec, '$.dt') AS DOUBLE))) THEN CAST(CAST(json_extract(rec, '$.dt') AS DOUBLE) AS BIGINT) END AS dt

    FROM recs
) AS t
WHERE dt IS NOT NULL AND (dt < floor(req_start / 86400) * 86400 OR dt > req_end)
