-- Delivered temperature rows typed plus accepted late lines, nothing merged.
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
)
SELECT 'obs' AS source, CAST(NULL AS BIGINT) AS line_id, station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN obs_time END AS obs_time, temperature, quality
FROM temperature_obs
UNION ALL
SELECT 'late', line_id, CAST(f[1] AS BIGINT), CAST(strptime(f[2], '%Y-%m-%d') AS DATE), f[3], CAST(f[4] AS DOUBLE), NULLIF(f[5], '')
FROM k WHERE skip IS NULL AND reason IS NULL
