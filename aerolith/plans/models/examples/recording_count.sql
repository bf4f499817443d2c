-- Example user model: how many readings the enriched silver table holds.
SELECT count(*) AS recordings FROM weather_rich
