-- Current reading per place and second: the copy with the latest ingestion time, then run id.
WITH ranked AS (
    SELECT
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS location,
        dt,
        arg_max(
            struct_pack(ingestion_id := ingestion_id, ingested_at := CAST(ingested_at AS TIMESTAMP),
                        temp := struct_extract(main, 'temp'), rain := struct_extract(rain, '1h')),
            -- exact ties fall back to the larger temperature, then rain, NULL lowest
            struct_pack(t := CAST(ingested_at AS TIMESTAMP), i := ingestion_id,
                        has_temp := struct_extract(main, 'temp') IS NOT NULL,
                        temp := coalesce(struct_extract(main, 'temp'), 0),
                        has_rain := struct_extract(rain, '1h') IS NOT NULL,
                        rain := coalesce(struct_extract(rain, '1h'), 0))
        ) AS w,
        count(*) AS copies
    FROM weather_hourly
    GROUP BY 1, 2
)
SELECT location, dt, struct_extract(w, 'ingestion_id') AS ingestion_id, struct_extract(w, 'ingested_at') AS ingested_at,
    struct_extract(w, 'temp') AS temp, struct_extract(w, 'rain') AS rain, copies
FROM ranked
