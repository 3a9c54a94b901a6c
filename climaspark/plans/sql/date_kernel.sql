-- Seasonal gap and weight to 2013-11-05 for every earlier reading with a valid date.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, DATE '2013-11-05' AS tday FROM temperature_obs)
SELECT station_id, obs_date, CAST(least(((tday - obs_date) % 365 + 365) % 365, 365 - ((tday - obs_date) % 365 + 365) % 365) AS INTEGER) AS gap_days, exp(-pow((least(((tday - obs_date) % 365 + 365) % 365, 365 - ((tday - obs_date) % 365 + 365) % 365)) / 20.0, 2)) AS w_date
FROM t WHERE obs_date < tday
