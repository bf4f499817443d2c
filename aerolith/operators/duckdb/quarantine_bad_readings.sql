-- First failing quality rule per raw weather row.
SELECT path, dt,
    CASE
        WHEN path IS NULL OR NOT ends_with(path, '.json') THEN 'no_location'
        WHEN dt IS NULL THEN 'no_dt'
        WHEN main IS NULL OR struct_extract(main, 'temp') IS NULL THEN 'no_main'
        WHEN struct_extract(main, 'humidity') NOT BETWEEN 0 AND 100 THEN 'bad_humidity'
        WHEN struct_extract(clouds, 'all') NOT BETWEEN 0 AND 100 THEN 'bad_clouds'
        WHEN struct_extract(wind, 'deg') NOT BETWEEN 0 AND 360 THEN 'bad_direction'
        WHEN struct_extract(rain, '1h') < 0 THEN 'negative_rain'
        WHEN struct_extract(main, 'temp_min') > struct_extract(main, 'temp_max') THEN 'temp_order'
    END AS reason
FROM weather_hourly
