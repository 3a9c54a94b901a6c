-- Readings over five standard deviations from the mean of their calendar month.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, obs_time, temperature, quality FROM temperature_obs
), s AS (
  SELECT month(obs_date) AS m, AVG(temperature) AS month_mean, stddev_samp(temperature) AS month_stddev
  FROM t WHERE obs_date IS NOT NULL AND temperature IS NOT NULL GROUP BY 1
)
SELECT station_id, obs_date, obs_time, temperature, quality, month_mean, month_stddev
FROM t JOIN s ON month(t.obs_date) = s.m
WHERE abs(temperature - month_mean) > 5 * month_stddev
