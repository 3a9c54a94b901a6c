-- The split of each station's yearly differences from its neighbours that is strongest.
WITH place AS (
  SELECT station_id, latitude AS lat, longitude AS lon FROM station_registry
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
), t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature
  FROM temperature_obs WHERE temperature IS NOT NULL AND station_id IN (SELECT station_id FROM station_registry)
), anomaly AS (
  SELECT station_id, year(d) AS y, temperature - AVG(temperature) OVER (PARTITION BY station_id, month(d)) AS a FROM t WHERE d IS NOT NULL
), yearly AS (
  SELECT station_id, y, AVG(a) AS a FROM anomaly GROUP BY station_id, y
), near AS (
  SELECT p.station_id, q.station_id AS other FROM place p JOIN place q ON p.station_id <> q.station_id
  WHERE 2 * 6367 * asin(sqrt(least(1, sin(radians(q.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(q.lon - p.lon) / 2) ** 2))) <= 100
), diff AS (
  SELECT v.station_id, v.y, v.a - AVG(o.a) AS x FROM yearly v JOIN near USING (station_id) JOIN yearly o ON o.station_id = near.other AND o.y = v.y
  GROUP BY v.station_id, v.y, v.a
), cut AS (
  SELECT c.station_id, c.y, COUNT(*) FILTER (d.y < c.y) AS a, COUNT(*) FILTER (d.y >= c.y) AS b,
    AVG(d.x) FILTER (d.y >= c.y) - AVG(d.x) FILTER (d.y < c.y) AS shift, stddev_samp(d.x) AS s
  FROM diff c JOIN diff d USING (station_id) GROUP BY c.station_id, c.y
), scored AS (
  SELECT station_id, y, shift, a * b / (a + b) * shift ** 2 / s ** 2 AS strength FROM cut WHERE a > 0 AND s > 1e-9
), best AS (
  SELECT *, MAX(strength) OVER (PARTITION BY station_id) AS most FROM scored
)
SELECT station_id, CAST(y AS INTEGER) AS shift_year, shift, strength FROM best WHERE strength >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY y) = 1
