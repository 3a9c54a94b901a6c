WITH r AS (
  SELECT station_id, temperature AS t, date_diff('day', DATE '2000-01-01', ('2000' || obs_date[5:])::DATE) AS place
  FROM temperature_obs
  WHERE temperature IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(obs_date AS DATE) IS NOT NULL
    AND obs_date BETWEEN '1960-01-01' AND '2014-12-31'
), near AS (
  SELECT station_id, (place + step + 366) % 366 AS place, list_sort(list(t)) AS t, count(*) AS n FROM r, range(-7, 8) s(step) GROUP BY ALL
), dated AS (
  SELECT *, DATE '2000-01-01' + place::INT AS d FROM near
)
SELECT station_id, month(d)::INT AS month, day(d)::INT AS day, n AS n_readings,
  t[(n + 9) // 10] AS low_temperature, t[(n + 1) // 2] AS median_temperature, t[(9 * n + 9) // 10] AS high_temperature
FROM dated
