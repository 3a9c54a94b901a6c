-- Per station-day on both sides: highest temperature in (25, 30) and largest precipitation reading.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs
), p AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
), td AS (
  SELECT station_id, d, MAX(temperature) AS max_temperature
  FROM t WHERE d IS NOT NULL AND station_id IS NOT NULL AND temperature > 25 AND temperature < 30
  GROUP BY 1, 2
), pd AS (
  SELECT station_id, d, MAX(precipitation) AS max_precipitation
  FROM p WHERE d IS NOT NULL AND station_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT station_id, d AS obs_date, max_temperature, max_precipitation
FROM td JOIN pd USING (station_id, d)
