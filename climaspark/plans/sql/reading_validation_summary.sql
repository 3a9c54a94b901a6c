-- Per table and station: bad dates, bad times, null values and exact repeated rows.
WITH g AS (
  SELECT 'temperature_obs' AS table_name, station_id, obs_date, obs_time, temperature AS v, quality, COUNT(*) AS n
  FROM temperature_obs GROUP BY ALL
  UNION ALL
  SELECT 'precipitation_obs', station_id, obs_date, obs_time, precipitation, quality, COUNT(*)
  FROM precipitation_obs GROUP BY ALL
)
SELECT table_name, station_id,
       CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN (CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_bad_date,
       CAST(SUM(CASE WHEN (CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN obs_time END) IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_bad_time,
       CAST(SUM(CASE WHEN v IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_value,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS n_repeat_rows
FROM g
GROUP BY 1, 2
