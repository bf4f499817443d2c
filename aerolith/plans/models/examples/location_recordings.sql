-- Example user model: readings per place with the first and last reading time.
WITH readings AS (
    SELECT location, recorded_at FROM weather_rich
)
SELECT
    location,
    count(*) AS recordings,
    min(recorded_at) AS first_at,
    max(recorded_at) AS last_at
FROM readings
GROUP BY location
