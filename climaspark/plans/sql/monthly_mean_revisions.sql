-- Station monthly means before and after late lines replace what was delivered.
WITH c AS (
  SELECT line_id, file_name,
         rtrim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, chr(13)) AS clean
  FROM reading_lines
), f AS (
  SELECT line_id, file_name, clean, list_transform(string_split(clean, ';'), lambda x: trim(x)) AS f FROM c
), k AS (
  SELECT *,
         CASE WHEN clean = '' OR lower(f[1]) = 'station_number' THEN 'skipped' END AS skip,
         CASE WHEN len(f) <> 5 THEN 'field_count'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_station'
              WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_temperature'
         END AS reason
  FROM f
), late AS (
  SELECT CAST(f[1] AS BIGINT) AS station_id, CAST(strptime(f[2], '%Y-%m-%d') AS DATE) AS obs_date, f[3] AS obs_time,
         CAST(f[4] AS DOUBLE) AS temperature, NULLIF(f[5], '') AS quality, line_id
  FROM k WHERE skip IS NULL AND reason IS NULL
), latest AS (
  SELECT station_id, obs_date, obs_time, arg_max(temperature, line_id) AS temperature FROM late GROUP BY 1, 2, 3
), base AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, obs_time, temperature FROM temperature_obs
), old AS (
  SELECT * FROM base WHERE obs_date IS NOT NULL AND temperature IS NOT NULL
), new AS (
  SELECT * FROM old o WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.station_id = o.station_id AND l.obs_date = o.obs_date AND l.obs_time = o.obs_time)
  UNION ALL SELECT * FROM latest
), months AS (
  SELECT station_id, date_trunc('month', obs_date) AS m, COUNT(*) AS n_late FROM latest GROUP BY 1, 2
)
SELECT station_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, n_late,
       (SELECT AVG(temperature) FROM old o WHERE o.station_id = months.station_id AND date_trunc('month', o.obs_date) = m) AS old_avg_temperature,
       (SELECT AVG(temperature) FROM new n WHERE n.station_id = months.station_id AND date_trunc('month', n.obs_date) = m) AS new_avg_temperature
FROM months
