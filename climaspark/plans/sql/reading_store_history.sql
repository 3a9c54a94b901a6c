-- The store after each late file, and the runs of versions that hold each reading.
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
         CAST(f[4] AS DOUBLE) AS temperature, NULLIF(f[5], '') AS quality, line_id, file_name
  FROM k WHERE skip IS NULL AND reason IS NULL
), files AS (
  SELECT file_name, row_number() OVER (ORDER BY min(line_id))::INT AS number FROM reading_lines GROUP BY file_name
), versions AS (
  SELECT number AS version FROM files UNION SELECT 0
), latest AS (
  SELECT version, station_id, obs_date, obs_time, v.temperature, v.quality
  FROM (SELECT version, station_id, obs_date, obs_time,
               arg_max(struct_pack(temperature := temperature, quality := quality), line_id) AS v
        FROM late JOIN files USING (file_name) JOIN versions ON number <= version
        WHERE station_id IN (SELECT station_id FROM station_registry) GROUP BY 1, 2, 3, 4)
), base AS (
  SELECT DISTINCT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date, obs_time, temperature, quality FROM temperature_obs
  WHERE regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND temperature IS NOT NULL
    AND station_id IN (SELECT station_id FROM station_registry)
), store AS (
  SELECT version, b.* FROM base b, versions v WHERE obs_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.version = v.version AND l.station_id = b.station_id AND l.obs_date = b.obs_date AND l.obs_time = b.obs_time)
  UNION ALL SELECT * FROM latest
), runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY station_id, obs_date, obs_time, temperature, quality ORDER BY version) AS run FROM store
)
SELECT station_id, obs_date, obs_time, temperature, quality, min(version) AS first_version,
  nullif(max(version), (SELECT max(version) FROM versions)) AS last_version
FROM runs GROUP BY station_id, obs_date, obs_time, temperature, quality, run
