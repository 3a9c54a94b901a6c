-- Lowest and highest counted temperature per station and year 1950-2014.
WITH t AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature
  FROM temperature_obs
)
SELECT CAST(year(d) AS INTEGER) AS year, station_id,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature
FROM t
WHERE d BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
GROUP BY 1, 2
