-- Exact mean temperature per station and month 1960-2014, by the mean.
WITH t AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature
  FROM temperature_obs
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, station_id,
       CAST(SUM(CAST(round(temperature * 1000000) AS BIGINT)) AS DOUBLE) / (COUNT(temperature) * 1000000.0) AS avg_temperature
FROM t
WHERE d BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY avg_temperature DESC, year, month, station_id
