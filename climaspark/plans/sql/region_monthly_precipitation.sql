-- County monthly precipitation 1993-2016: station monthly totals averaged over reporting stations.
WITH p AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
  WHERE station_id IN (SELECT station_id FROM county_station_list)
), totals AS (
  SELECT station_id, year(d) AS y, month(d) AS m, SUM(CAST(round(precipitation * 1000000) AS BIGINT)) AS total
  FROM p
  WHERE d BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND precipitation IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(SUM(total) AS DOUBLE) / (COUNT(*) * 1000000.0) AS avg_monthly_precipitation
FROM totals
GROUP BY 1, 2
ORDER BY year DESC, month DESC
