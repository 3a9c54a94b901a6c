-- The five registry stations nearest to each request's place.
WITH d AS (
  SELECT r.request_id, s.station_id,
         2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - r.latitude) / 2), 2) + cos(radians(r.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.longitude) / 2), 2)))) AS distance_km
  FROM forecast_requests r, station_registry s
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, station_id) AS rank FROM d
) WHERE rank <= 5
