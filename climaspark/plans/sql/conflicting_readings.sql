-- Station, date and time keys with two or more distinct temperatures.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN obs_time END AS tm, temperature FROM temperature_obs
)
SELECT station_id, d AS obs_date, tm AS obs_time, COUNT(*) AS n_rows,
       COUNT(DISTINCT temperature) AS n_values,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature
FROM t
WHERE d IS NOT NULL AND tm IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT temperature) >= 2
