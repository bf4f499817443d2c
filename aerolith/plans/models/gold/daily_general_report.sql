-- Per place and UTC day: average weather, extreme temperatures, total and peak rain,
-- and average air quality, over every reading/pollution pair of the same place and second
-- (a reading without pollution counts once). No rounding.
--
-- Each side is first reduced to one row per reading key, so a key repeated many times
-- (re-ingestions, exact copies) never materialises the product of its copies and never
-- lands whole in one task. Over the pairs of a key, a reading value appears once per
-- matching pollution row (m) and a pollution value once per reading copy (n), so sums and
-- counts are weighted by the other side's multiplicity; averages are their quotients.
WITH readings AS (
    SELECT
        weather_id,
        -- the key `<location>-<dt>` fixes place and day: grouping by the key alone lets the
        -- join reuse this aggregate's partitioning, and the place is what the key has before `-<dt>`
        max(recorded_at) AS recorded_at,
        count(*) AS n,
        sum(clouds) AS s_clouds, count(clouds) AS c_clouds,
        sum(temperature_feels_like) AS s_feels, count(temperature_feels_like) AS c_feels,
        sum(avg_temperature) AS s_temp, count(avg_temperature) AS c_temp,
        max(max_temperature) AS max_temperature,
        min(min_temperature) AS min_temperature,
        sum(humidity) AS s_humidity, count(humidity) AS c_humidity,
        sum(pressure) AS s_pressure, count(pressure) AS c_pressure,
        sum(degrees) AS s_degrees, count(degrees) AS c_degrees,
        sum(wind_gusts) AS s_gusts, count(wind_gusts) AS c_gusts,
        sum(wind_speed) AS s_speed, count(wind_speed) AS c_speed,
        sum(rain) AS s_rain,
        max(rain) AS max_rain
    FROM weather_rich
    GROUP BY weather_id
),
pollution AS (
    SELECT
        air_pollution_id,
        count(*) AS m,
        sum(co) AS s_co, count(co) AS c_co,
        sum(nh3) AS s_nh3, count(nh3) AS c_nh3,
        sum(no) AS s_no, count(no) AS c_no,
        sum(no2) AS s_no2, count(no2) AS c_no2,
        sum(o3) AS s_o3, count(o3) AS c_o3,
        sum(pm10) AS s_pm10, count(pm10) AS c_pm10,
        sum(pm2_5) AS s_pm2_5, count(pm2_5) AS c_pm2_5,
        sum(so2) AS s_so2, count(so2) AS c_so2,
        sum(air_quality_index) AS s_aqi, count(air_quality_index) AS c_aqi
    FROM air_pollution_parsed
    GROUP BY air_pollution_id
),
pairs AS (
    SELECT
        left(r.weather_id, length(r.weather_id) - 1 - length(CAST(
            timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', r.recorded_at) AS STRING))) AS location,
        to_date(r.recorded_at) AS recorded_day,
        r.*,
        coalesce(p.m, 1) AS w_weight,
        p.*
    FROM readings AS r
    LEFT JOIN pollution AS p ON r.weather_id = p.air_pollution_id
)
SELECT
    location,
    recorded_day,
    sum(s_clouds * w_weight) / nullif(sum(c_clouds * w_weight), 0) AS clouds,
    sum(s_feels * w_weight) / nullif(sum(c_feels * w_weight), 0) AS temperature_feels_like,
    sum(s_temp * w_weight) / nullif(sum(c_temp * w_weight), 0) AS avg_temperature,
    max(max_temperature) AS max_temperature,
    min(min_temperature) AS min_temperature,
    sum(s_humidity * w_weight) / nullif(sum(c_humidity * w_weight), 0) AS humidity,
    sum(s_pressure * w_weight) / nullif(sum(c_pressure * w_weight), 0) AS pressure,
    sum(s_degrees * w_weight) / nullif(sum(c_degrees * w_weight), 0) AS degrees,
    sum(s_gusts * w_weight) / nullif(sum(c_gusts * w_weight), 0) AS wind_gusts,
    sum(s_speed * w_weight) / nullif(sum(c_speed * w_weight), 0) AS wind_speed,
    sum(s_rain * w_weight) AS rain,
    max(max_rain) AS max_rain,
    sum(s_co * n) / nullif(sum(c_co * n), 0) AS co,
    sum(s_nh3 * n) / nullif(sum(c_nh3 * n), 0) AS nh3,
    sum(s_no * n) / nullif(sum(c_no * n), 0) AS no,
    sum(s_no2 * n) / nullif(sum(c_no2 * n), 0) AS no2,
    sum(s_o3 * n) / nullif(sum(c_o3 * n), 0) AS o3,
    sum(s_pm10 * n) / nullif(sum(c_pm10 * n), 0) AS pm10,
    sum(s_pm2_5 * n) / nullif(sum(c_pm2_5 * n), 0) AS pm2_5,
    sum(s_so2 * n) / nullif(sum(c_so2 * n), 0) AS so2,
    sum(s_aqi * n) / nullif(sum(c_aqi * n), 0) AS air_quality_index
FROM pairs
GROUP BY location, recorded_day
