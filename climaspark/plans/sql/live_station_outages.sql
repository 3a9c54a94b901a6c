WITH days AS (
  SELECT DISTINCT station_id, try_cast(obs_date AS DATE) AS d FROM temperature_obs
  WHERE temperature IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(obs_date AS DATE) IS NOT NULL
), gaps AS (
  SELECT station_id, d AS last_date, lead(d) OVER (PARTITION BY station_id ORDER BY d) AS back_date FROM days
)
SELECT *, coalesce(back_date, (SELECT max(d) FROM days)) - last_date AS n_days FROM gaps WHERE n_days > 30
