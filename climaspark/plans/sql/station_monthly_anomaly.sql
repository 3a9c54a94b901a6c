-- Station-month mean temperature 1960-2014 against the station's normal for that calendar month.
WITH t AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature
  FROM temperature_obs
), m AS (
  SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         SUM(CAST(round(temperature * 1000000) AS BIGINT)) AS s, COUNT(*) AS n
  FROM t
  WHERE d BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
  GROUP BY 1, 2, 3
), nrm AS (
  SELECT station_id, month, SUM(s) AS ns, SUM(n) AS nn FROM m GROUP BY 1, 2
)
SELECT m.station_id, m.year, m.month,
       CAST(m.s AS DOUBLE) / (m.n * 1000000.0) AS avg_temperature,
       CAST(nrm.ns AS DOUBLE) / (nrm.nn * 1000000.0) AS normal_temperature,
       CAST(m.s AS DOUBLE) / (m.n * 1000000.0) - CAST(nrm.ns AS DOUBLE) / (nrm.nn * 1000000.0) AS anomaly
FROM m JOIN nrm USING (station_id, month)
ORDER BY anomaly DESC, station_id, year, month
