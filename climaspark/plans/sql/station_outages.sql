WITH service AS (
  SELECT DISTINCT station_id, readings_from[:10]::DATE AS a, readings_to[:10]::DATE AS b
  FROM station_registry
  WHERE regexp_full_match(readings_from, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(readings_to, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND try_cast(readings_from[:10] AS DATE) IS NOT NULL AND try_cast(readings_to[:10] AS DATE) IS NOT NULL
), covered AS (
  SELECT station_id, obs_date FROM temperature_obs WHERE temperature IS NOT NULL
  UNION SELECT station_id, obs_date FROM precipitation_obs WHERE precipitation IS NOT NULL
), days AS (
  SELECT station_id, a, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS d FROM service
), missing AS (
  SELECT station_id, a, d, d - row_number() OVER (PARTITION BY station_id, a ORDER BY d)::INT AS run
  FROM days ANTI JOIN covered ON covered.station_id = days.station_id AND covered.obs_date = strftime(days.d, '%Y-%m-%d')
)
SELECT station_id, min(d) AS first_date, max(d) AS last_date, count(*) AS n_days FROM missing GROUP BY station_id, a, run
