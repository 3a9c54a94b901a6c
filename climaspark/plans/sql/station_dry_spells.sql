-- Longest run of consecutive dry days per station: day by day, from the last day that broke a run.
WITH p AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
), days AS (
  SELECT station_id, d, MAX(precipitation) > 0 AS wet FROM p
  WHERE station_id IS NOT NULL AND d IS NOT NULL AND precipitation IS NOT NULL GROUP BY ALL
), dry AS (SELECT station_id, d FROM days WHERE NOT wet
), starts AS (
  SELECT station_id, d FROM dry a WHERE NOT EXISTS (SELECT 1 FROM dry b WHERE b.station_id = a.station_id AND b.d = a.d - 1)
), ends AS (
  SELECT station_id, d FROM dry a WHERE NOT EXISTS (SELECT 1 FROM dry b WHERE b.station_id = a.station_id AND b.d = a.d + 1)
), runs AS (
  SELECT s.station_id, s.d AS first_date, MIN(e.d) AS last_date
  FROM starts s JOIN ends e ON e.station_id = s.station_id AND e.d >= s.d GROUP BY ALL
)
SELECT station_id, first_date, last_date, CAST(last_date - first_date + 1 AS BIGINT) AS n_days FROM runs
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_date - first_date DESC, first_date) = 1
