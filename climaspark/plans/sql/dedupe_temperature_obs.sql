-- Distinct temperature rows, nulls equal to nulls.
SELECT DISTINCT station_id, obs_date, obs_time, temperature, quality FROM temperature_obs
