-- Readings with a valid date enriched with their registry station's name and coordinates.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, obs_time, temperature FROM temperature_obs)
SELECT t.station_id, s.station_name, s.latitude, s.longitude, t.d AS obs_date, t.obs_time, t.temperature
FROM t JOIN station_registry s ON s.station_id = t.station_id
WHERE t.d IS NOT NULL
