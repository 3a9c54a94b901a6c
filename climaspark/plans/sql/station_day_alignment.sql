-- Temperature extremes and precipitation total per station-day found in either table.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs),
p AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs),
td AS (
  SELECT station_id, d, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature
  FROM t WHERE d IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
), pd AS (
  SELECT station_id, d, CAST(ROUND(SUM(CAST(precipitation AS DECIMAL(18,6))), 1) AS DOUBLE) AS total_precipitation
  FROM p WHERE d IS NOT NULL AND precipitation IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(td.station_id, pd.station_id) AS station_id, COALESCE(td.d, pd.d) AS obs_date,
       min_temperature, max_temperature, total_precipitation
FROM td FULL OUTER JOIN pd ON td.station_id = pd.station_id AND td.d = pd.d
