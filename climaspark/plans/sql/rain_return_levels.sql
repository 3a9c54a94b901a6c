-- Gumbel levels by moments over each station's yearly maxima of daily precipitation.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
), daily AS (
  SELECT station_id, d, CAST(round(SUM(CAST(precipitation AS DECIMAL(18, 6))), 1) AS DOUBLE) AS total
  FROM t WHERE station_id IS NOT NULL AND d IS NOT NULL AND precipitation IS NOT NULL GROUP BY station_id, d
), yearly AS (
  SELECT station_id, year(d) AS y, MAX(total) AS most FROM daily GROUP BY station_id, year(d)
), fitted AS (
  SELECT station_id, COUNT(*) AS n_years, AVG(most) AS m, stddev_samp(most) AS s FROM yearly GROUP BY station_id HAVING COUNT(*) >= 2
)
SELECT station_id, n_years,
  m - s * sqrt(6) / pi() * (0.5772156649 + ln(ln(10 / 9.0::DOUBLE))) AS level_10,
  m - s * sqrt(6) / pi() * (0.5772156649 + ln(ln(50 / 49.0::DOUBLE))) AS level_50,
  m - s * sqrt(6) / pi() * (0.5772156649 + ln(ln(100 / 99.0::DOUBLE))) AS level_100
FROM fitted
