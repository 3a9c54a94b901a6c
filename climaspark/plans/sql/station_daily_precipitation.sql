-- Per station-day: count, total rounded to 0.1, largest single reading.
WITH p AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs)
SELECT station_id, d AS obs_date, COUNT(*) AS n_readings,
       CAST(ROUND(SUM(CAST(precipitation AS DECIMAL(18,6))), 1) AS DOUBLE) AS total_precipitation,
       MAX(precipitation) AS max_precipitation
FROM p WHERE d IS NOT NULL AND precipitation IS NOT NULL AND station_id IS NOT NULL
GROUP BY 1, 2
