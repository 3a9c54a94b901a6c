-- Time-of-day gap and weight to 00:00:00 for every reading with a valid time.
WITH t AS (SELECT station_id, obs_time, CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60 + CAST(substr(obs_time, 7, 2) AS INTEGER) AS sec, 0 AS tsec FROM temperature_obs WHERE regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT station_id, obs_time, least((((tsec - sec) % 86400 + 86400) % 86400) / 3600.0, 24 - (((tsec - sec) % 86400 + 86400) % 86400) / 3600.0) AS gap_hours, exp(-pow((least((((tsec - sec) % 86400 + 86400) % 86400) / 3600.0, 24 - (((tsec - sec) % 86400 + 86400) % 86400) / 3600.0)) / 4.0, 2)) AS w_time FROM t
