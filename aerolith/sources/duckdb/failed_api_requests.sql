-- Unusable responses, why, and whether a later request for the same window was usable.
WITH p AS (
    SELECT *,
        CASE
            WHEN http_status <> 200 OR NOT coalesce(json_valid(body), false) THEN false
            WHEN json_type(body) <> 'OBJECT' THEN false
            ELSE coalesce(json_type(body, '$.list') = 'ARRAY', false)
        END AS usable
    FROM api_pages
)
SELECT a.request_id, a.endpoint, a.http_status,
    CASE WHEN a.http_status <> 200 THEN 'http_error' ELSE 'invalid_body' END AS reason,
    EXISTS (
        SELECT 1 FROM p AS b
        WHERE b.usable AND b.endpoint = a.endpoint AND b.lat = a.lat AND b.lon = a.lon
            AND b.req_start = a.req_start AND b.req_end = a.req_end AND b.received_at > a.received_at
    ) AS recovered
FROM p AS a WHERE NOT a.usable
