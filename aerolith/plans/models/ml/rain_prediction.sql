-- Training table: each place-day's weather labelled with the rain class of the place's
-- next reported day (the next row, however many days later; a place's last row is dry).
WITH next_day AS (
    SELECT
        *,
        lead(rain) OVER by_day AS next_day_rain,
        lead(max_rain) OVER by_day AS next_day_max_rain
    FROM daily_general_report
    WINDOW by_day AS (PARTITION BY location ORDER BY recorded_day)
)
SELECT
    recorded_day,
    location,
    clouds,
    temperature_feels_like,
    avg_temperature,
    max_temperature,
    min_temperature,
    humidity,
    pressure,
    degrees,
    wind_gusts,
    wind_speed,
    rain,
    max_rain,
    CASE
        WHEN next_day_rain > 0.5 THEN
            CASE
                WHEN next_day_max_rain BETWEEN 0 AND 2.5 THEN 'light'
                WHEN next_day_max_rain > 2.5 AND next_day_max_rain <= 7.5 THEN 'moderate'
                WHEN next_day_max_rain > 7.5 THEN 'intense'
            END
        ELSE 'dry'
    END AS rain_prediction
FROM next_day
