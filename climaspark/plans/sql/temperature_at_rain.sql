WITH rain AS (
  SELECT station_id, obs_date::DATE AS obs_date, obs_time, precipitation, (obs_date || ' ' || obs_time)::TIMESTAMP AS m
  FROM precipitation_obs
  WHERE precipitation > 0 AND station_id IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(obs_date AS DATE) IS NOT NULL AND regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), known AS (
  SELECT station_id, try_cast(obs_date || ' ' || obs_time AS TIMESTAMP) AS m, avg(temperature) AS temperature
  FROM temperature_obs
  WHERE temperature IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(obs_date AS DATE) IS NOT NULL AND regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  GROUP BY ALL
)
SELECT r.station_id, obs_date, obs_time, precipitation, k.temperature, (epoch(r.m) - epoch(k.m)) / 3600.0 AS age_hours
FROM rain r ASOF LEFT JOIN known k ON r.station_id = k.station_id AND r.m >= k.m
