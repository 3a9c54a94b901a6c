-- Exact mean precipitation reading per county station and month, all years.
WITH p AS (
  SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, precipitation FROM precipitation_obs
  WHERE station_id IN (SELECT station_id FROM county_station_list)
)
SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(SUM(CAST(round(precipitation * 1000000) AS BIGINT)) AS DOUBLE) / (COUNT(precipitation) * 1000000.0) AS avg_precipitation
FROM p
WHERE d IS NOT NULL AND precipitation IS NOT NULL
GROUP BY 1, 2, 3
