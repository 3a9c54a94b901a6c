-- Slope of each station's yearly means 1960-2014 per calendar month, in degrees a decade.
WITH t AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, temperature FROM temperature_obs
), m AS (
  SELECT station_id, CAST(month(d) AS INTEGER) AS month, year(d) AS year, AVG(temperature) AS mean
  FROM t WHERE d BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
  GROUP BY ALL
)
SELECT station_id, month, COUNT(*) AS n_years, round(10 * regr_slope(mean, year), 6) AS trend_per_decade
FROM m GROUP BY station_id, month HAVING COUNT(*) >= 2
