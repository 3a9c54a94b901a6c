-- Stations whose highest temperature lies in 25-30 and largest daily precipitation total in 100-200.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs
), p AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
), tmax AS (
  SELECT station_id, MAX(temperature) AS max_temperature
  FROM t WHERE d IS NOT NULL AND temperature IS NOT NULL AND station_id IS NOT NULL
  GROUP BY 1
), daily AS (
  SELECT station_id, d, CAST(ROUND(SUM(CAST(precipitation AS DECIMAL(18,6))), 1) AS DOUBLE) AS total
  FROM p WHERE d IS NOT NULL AND precipitation IS NOT NULL AND station_id IS NOT NULL
  GROUP BY 1, 2
), pmax AS (
  SELECT station_id, MAX(total) AS max_daily_precipitation FROM daily GROUP BY 1
)
SELECT station_id, max_temperature, max_daily_precipitation
FROM tmax JOIN pmax USING (station_id)
WHERE max_temperature BETWEEN 25 AND 30 AND max_daily_precipitation BETWEEN 100 AND 200
ORDER BY station_id DESC
