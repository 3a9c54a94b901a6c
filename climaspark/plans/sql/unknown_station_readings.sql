-- Readings of stations missing from the registry, per table and station.
WITH r AS (
  SELECT 'temperature_obs' AS table_name, station_id, obs_date FROM temperature_obs
  UNION ALL
  SELECT 'precipitation_obs', station_id, obs_date FROM precipitation_obs
)
SELECT table_name, station_id, COUNT(*) AS n_rows, MIN(CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END) AS first_date, MAX(CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END) AS last_date
FROM r
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_registry)
GROUP BY 1, 2
