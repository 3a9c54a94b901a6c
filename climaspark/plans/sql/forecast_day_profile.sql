-- Both forecasts for each request's place and date at eleven times of day.
WITH hist AS (
  SELECT t.station_id, t.d AS obs_date, t.obs_time, t.sec, t.temperature, s.latitude AS slat, s.longitude AS slon
  FROM (
    SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, obs_time,
           CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60 + CAST(substr(obs_time, 7, 2) AS INTEGER) END AS sec, temperature
    FROM temperature_obs
  ) t JOIN station_registry s ON s.station_id = t.station_id
  WHERE t.d IS NOT NULL AND t.sec IS NOT NULL AND t.temperature IS NOT NULL
), req0 AS (
  SELECT request_id, latitude AS tlat, longitude AS tlon,
         CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(target_date, '%Y-%m-%d') AS DATE) END AS tday
  FROM forecast_requests
), req AS (
  SELECT req0.*, tm.target_time, tm.tsec FROM req0, (VALUES ('00:00:00', 0), ('22:00:00', 79200), ('20:00:00', 72000), ('18:00:00', 64800), ('16:00:00', 57600), ('14:00:00', 50400), ('12:00:00', 43200), ('10:00:00', 36000), ('08:00:00', 28800), ('06:00:00', 21600), ('04:00:00', 14400)) AS tm(target_time, tsec)
), pairs AS (
  SELECT r.request_id, r.target_time, h.temperature,
         exp(-pow((2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(tlat - slat) / 2), 2) + cos(radians(slat)) * cos(radians(tlat)) * pow(sin(radians(tlon - slon) / 2), 2))))) / 1000.0, 2)) AS wd, exp(-pow((least(((tday - obs_date) % 365 + 365) % 365, 365 - ((tday - obs_date) % 365 + 365) % 365)) / 20.0, 2)) AS wg, exp(-pow((least((((tsec - sec) % 86400 + 86400) % 86400) / 3600.0, 24 - (((tsec - sec) % 86400 + 86400) % 86400) / 3600.0)) / 4.0, 2)) AS wt
  FROM hist h JOIN req r ON h.obs_date < r.tday
), agg AS (
  SELECT request_id, target_time,
         SUM((wd + wg + wt) * temperature) AS a, SUM(wd + wg + wt) AS b,
         SUM(wd * wg * wt * temperature) AS c, SUM(wd * wg * wt) AS e
  FROM pairs GROUP BY 1, 2
)
SELECT r.request_id, r.target_time, CASE WHEN b <> 0 THEN a / b END AS temperature_sum,
       CASE WHEN e <> 0 THEN c / e END AS temperature_product
FROM req r LEFT JOIN agg USING (request_id, target_time)
