-- Typed condition rows, keyed to their reading by place and time.
-- `weather_id` is the condition code, not the reading key; `parent_id` is `<location>-<dt>`,
-- rebuilt from the bronze link `<path>-<dt>`: `dt` is the number at the end, with its sign if it
-- has one, the rest is the path, whose file name without `.json` is the place.
WITH link AS (
    SELECT
        *,
        regexp_extract(parent_id, r'^(.*?)-(-?\d+)$', 2) AS link_dt,
        substring_index(regexp_extract(parent_id, r'^(.*?)-(-?\d+)$', 1), '/', -1) AS link_file
    FROM weather__weather
)
SELECT
    id AS weather_id,
    main AS weather_name,
    description AS weather_description,
    icon,
    parent_id AS path_and_dt,
    staged_id,
    CAST(staged_at AS TIMESTAMP_NTZ) AS staged_at,
    CASE WHEN endswith(link_file, '.json') THEN left(link_file, length(link_file) - 5) ELSE link_file END
        AS location,
    link_dt AS dt,
    location || '-' || link_dt AS parent_id
FROM link
