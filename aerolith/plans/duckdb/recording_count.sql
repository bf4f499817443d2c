SELECT count(*) AS recordings FROM weather_hourly
