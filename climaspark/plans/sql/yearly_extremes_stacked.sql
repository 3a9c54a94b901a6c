-- The yearly extremes 1950-2014 as two labelled rows a year.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature
  FROM temperature_obs
), y AS (
  SELECT CAST(year(d) AS INTEGER) AS year, MIN(temperature) AS lo, MAX(temperature) AS hi
  FROM t
  WHERE d BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
  GROUP BY 1
)
SELECT year, kind, temperature FROM (
  SELECT year, 'min' AS kind, lo AS temperature FROM y
  UNION ALL
  SELECT year, 'max' AS kind, hi AS temperature FROM y
)
ORDER BY temperature DESC, year, kind
