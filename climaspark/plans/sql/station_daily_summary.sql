-- Per station-day: count, lowest, highest and exact mean temperature.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs)
SELECT station_id, d AS obs_date, COUNT(*) AS n_readings,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       CAST(SUM(CAST(round(temperature * 1000000) AS BIGINT)) AS DOUBLE) / (COUNT(temperature) * 1000000.0) AS avg_temperature
FROM t WHERE d IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2
