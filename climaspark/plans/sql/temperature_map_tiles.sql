-- Every point of every tile against every station, weighted by distance.
WITH place AS (
  SELECT station_id, latitude AS lat, longitude AS lon FROM station_registry
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
), t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs
), usual AS (
  SELECT station_id, CAST(month(d) AS INTEGER) AS month, AVG(temperature) AS mean
  FROM t WHERE d BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL GROUP BY ALL
), used AS (
  SELECT * FROM place WHERE station_id IN (SELECT station_id FROM usual)
), bounds AS (
  SELECT CAST(floor(MIN(lat)) AS INTEGER) - 2 AS south, CAST(ceil(MAX(lat)) AS INTEGER) + 2 AS north, CAST(floor(MIN(lon)) AS INTEGER) - 6 AS west, CAST(ceil(MAX(lon)) AS INTEGER) + 6 AS east FROM used
), point AS (
  SELECT r, c FROM (SELECT unnest(range(south * 10, north * 10)) AS r FROM bounds), (SELECT unnest(range(west * 10, east * 10)) AS c FROM bounds)
), near AS (
  SELECT r, c, station_id, 2 * 6367 * asin(sqrt(least(1, sin(radians(lat - r / 10) / 2) ** 2 + cos(radians(r / 10)) * cos(radians(lat)) * sin(radians(lon - c / 10) / 2) ** 2))) AS km
  FROM point JOIN used ON abs(lat - r / 10) < 1
), value AS (
  SELECT r, c, month, round(SUM(exp(0 - (km / 50) ** 2) * mean) / SUM(exp(0 - (km / 50) ** 2)), 6) AS temperature
  FROM near JOIN usual USING (station_id) WHERE km <= 100 GROUP BY r, c, month
), side AS (SELECT unnest([0, 1]) AS step)
SELECT CAST(r // 10 - a.step AS INTEGER) AS tile_latitude, CAST(floor(c / 10) - b.step AS INTEGER) AS tile_longitude,
  CAST(r % 10 + 10 * a.step AS INTEGER) AS grid_row, CAST(c - 10 * floor(c / 10) + 10 * b.step AS INTEGER) AS grid_column, month, temperature
FROM value, side a, side b WHERE (a.step = 0 OR r % 10 = 0) AND (b.step = 0 OR c % 10 = 0)
