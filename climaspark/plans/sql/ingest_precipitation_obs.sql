-- Every precipitation row with a station typed; header lines (null station) dropped.
SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN obs_time END AS obs_time, CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60 + CAST(substr(obs_time, 7, 2) AS INTEGER) END AS second_of_day, precipitation, quality
FROM precipitation_obs
WHERE station_id IS NOT NULL
