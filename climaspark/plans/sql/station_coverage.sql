-- Per registry station: reading span against the declared service period.
WITH s AS (
  SELECT station_id,
         CAST(CASE WHEN regexp_full_match(readings_from, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN try_strptime(readings_from, '%Y-%m-%d %H:%M:%S') END AS DATE) AS declared_from,
         CAST(CASE WHEN regexp_full_match(readings_to, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN try_strptime(readings_to, '%Y-%m-%d %H:%M:%S') END AS DATE) AS declared_to
  FROM station_registry
), t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d FROM temperature_obs
)
SELECT s.station_id, s.declared_from, s.declared_to,
       COUNT(t.d) AS n_readings, MIN(t.d) AS first_obs_date, MAX(t.d) AS last_obs_date,
       COUNT(CASE WHEN t.d < s.declared_from OR t.d > s.declared_to THEN 1 END) AS n_outside
FROM s LEFT JOIN t ON t.station_id = s.station_id AND t.d IS NOT NULL
GROUP BY 1, 2, 3
