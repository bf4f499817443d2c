-- Per request chain (endpoint, coordinates, window end): hours asked for and delivered.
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
chains AS (
    SELECT endpoint, lat, lon, req_end, CAST(floor(min(req_start) / 86400) * 86400 AS BIGINT) AS first_start,
        count(*) AS requests
    FROM api_pages GROUP BY endpoint, lat, lon, req_end
),
pages AS (
    SELECT endpoint, lat, lon, req_end, count(*) AS pages FROM usable GROUP BY endpoint, lat, lon, req_end
),
got AS (
    SELECT c.endpoint, c.lat, c.lon, c.req_end, count(DISTINCT r.dt) AS hours_received
    FROM chains AS c
    JOIN (
        SELECT u.endpoint, u.lat, u.lon, u.req_end,
            CASE WHEN json_type(rr.rec, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(rr.rec, '$.dt') AS BIGINT) END AS dt
        FROM recs AS rr JOIN usable AS u ON rr.request_id = u.request_id
    ) AS r ON c.endpoint = r.endpoint AND c.lat = r.lat AND c.lon = r.lon AND c.req_end = r.req_end
    WHERE r.dt BETWEEN c.first_start AND c.req_end
    GROUP BY c.endpoint, c.lat, c.lon, c.req_end
)
SELECT c.endpoint, c.lat, c.lon, c.req_end, c.first_start,
    CAST(greatest(floor((c.req_end - c.first_start) / 3600) + 1, 0) AS BIGINT) AS hours_requested,
    CAST(coalesce(g.hours_received, 0) AS BIGINT) AS hours_received,
    CAST(coalesce(p.pages, 0) AS BIGINT) AS pages,
    c.requests,
    coalesce(g.hours_received, 0) >= greatest(floor((c.req_end - c.first_start) / 3600) + 1, 0) AS complete
FROM chains AS c
LEFT JOIN got AS g USING (endpoint, lat, lon, req_end)
LEFT JOIN pages AS p USING (endpoint, lat, lon, req_end)
