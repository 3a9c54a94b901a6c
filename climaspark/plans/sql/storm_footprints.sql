-- Storms by following links from every wet station-day to the earliest one it reaches.
WITH RECURSIVE place AS (
  SELECT station_id, latitude AS lat, longitude AS lon FROM station_registry
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
), t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation
  FROM precipitation_obs WHERE precipitation IS NOT NULL AND station_id IN (SELECT station_id FROM station_registry)
), wet AS (
  SELECT d, station_id, CAST(round(SUM(CAST(precipitation AS DECIMAL(18, 6))), 1) AS DOUBLE) AS total
  FROM t WHERE d IS NOT NULL GROUP BY d, station_id HAVING total >= 100
), link AS (
  SELECT a.d, a.station_id, b.d AS d2, b.station_id AS s2
  FROM wet a JOIN wet b ON abs(a.d - b.d) <= 1 LEFT JOIN place p ON p.station_id = a.station_id LEFT JOIN place q ON q.station_id = b.station_id
  WHERE a.station_id = b.station_id
    OR 2 * 6367 * asin(sqrt(least(1, sin(radians(q.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(q.lon - p.lon) / 2) ** 2))) <= 25
), reach AS (
  SELECT * FROM link UNION SELECT r.d, r.station_id, l.d2, l.s2 FROM reach r JOIN link l ON l.d = r.d2 AND l.station_id = r.s2
), root AS (
  SELECT d, station_id, d2, s2 FROM reach QUALIFY row_number() OVER (PARTITION BY d, station_id ORDER BY d2, s2) = 1
)
SELECT d2 AS first_date, s2 AS first_station_id, MAX(d) AS last_date, COUNT(DISTINCT station_id) AS n_stations, COUNT(*) AS n_station_days,
  CAST(SUM(CAST(total AS DECIMAL(18, 1))) AS DOUBLE) AS total_precipitation, MAX(total) AS max_daily_precipitation
FROM root JOIN wet USING (d, station_id) GROUP BY d2, s2
