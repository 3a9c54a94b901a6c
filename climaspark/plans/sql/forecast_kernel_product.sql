-- Forecast per request from the multiplied kernels; null without weight.
WITH hist AS (
  SELECT t.station_id, t.d AS obs_date, t.obs_time, t.sec, t.temperature, s.latitude AS slat, s.longitude AS slon
  FROM (
    SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS d, obs_time,
           CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60 + CAST(substr(obs_time, 7, 2) AS INTEGER) END AS sec, temperature
    FROM temperature_obs
  ) t JOIN station_registry s ON s.station_id = t.station_id
  WHERE t.d IS NOT NULL AND t.sec IS NOT NULL AND t.temperature IS NOT NULL
), req AS (
  SELECT request_id, latitude AS tlat, longitude AS tlon,
         CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(target_date, '%Y-%m-%d') AS DATE) END AS tday,
         CASE WHEN regexp_full_match(target_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(target_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(target_time, 4, 2) AS INTEGER) * 60 + CAST(substr(target_time, 7, 2) AS INTEGER) END AS tsec
  FROM forecast_requests
), pairs AS (
  SELECT r.request_id, h.station_id, h.obs_date, h.obs_time, h.temperature,
         exp(-pow((2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(tlat - slat) / 2), 2) + cos(radians(slat)) * cos(radians(tlat)) * pow(sin(radians(tlon - slon) / 2), 2))))) / 1000.0, 2)) AS w_distance,
         exp(-pow((least(((tday - obs_date) % 365 + 365) % 365, 365 - ((tday - obs_date) % 365 + 365) % 365)) / 20.0, 2)) AS w_date,
         exp(-pow((least((((tsec - sec) % 86400 + 86400) % 86400) / 3600.0, 24 - (((tsec - sec) % 86400 + 86400) % 86400) / 3600.0)) / 4.0, 2)) AS w_time
  FROM hist h JOIN req r ON h.obs_date < r.tday
  WHERE r.tsec IS NOT NULL
), agg AS (
  SELECT request_id, SUM(w_distance * w_date * w_time * temperature) AS a, SUM(w_distance * w_date * w_time) AS b
  FROM pairs GROUP BY 1
)
SELECT r.request_id, CASE WHEN b <> 0 THEN a / b END AS temperature
FROM forecast_requests r LEFT JOIN agg USING (request_id)
