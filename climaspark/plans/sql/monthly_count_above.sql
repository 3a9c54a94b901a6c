-- Per month 1950-2014: n_readings over readings with temperature > 10.
WITH t AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature
  FROM temperature_obs
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS n_readings
FROM t
WHERE d BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature > 10
GROUP BY 1, 2
ORDER BY n_readings DESC, year, month
