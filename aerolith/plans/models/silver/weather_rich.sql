-- Readings enriched with their collapsed condition name and description.
-- Conditions are collapsed to one row per reading key before the join, so the join never
-- adds rows. Name and description maxima are independent and may come from different
-- conditions.
WITH conditions AS (
    SELECT
        parent_id,
        max(weather_name) AS weather_name,
        max(weather_description) AS weather_description
    FROM weather__weather_parsed
    GROUP BY parent_id
)
SELECT
    w.weather_id,
    w.location,
    w.recorded_at,
    w.clouds,
    w.temperature_feels_like,
    w.avg_temperature,
    w.max_temperature,
    w.min_temperature,
    w.humidity,
    w.pressure,
    w.degrees,
    w.wind_gusts,
    w.wind_speed,
    w.rain,
    c.weather_name,
    c.weather_description
FROM weather_parsed AS w
LEFT JOIN conditions AS c ON w.weather_id = c.parent_id
