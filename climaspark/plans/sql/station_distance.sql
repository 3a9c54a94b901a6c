-- Haversine distance (radius 6367 km) and distance weight from every registry station to 58.4274 N, 14.826 E.
WITH s AS (SELECT station_id, latitude AS slat, longitude AS slon, 58.4274 AS tlat, 14.826 AS tlon FROM station_registry)
SELECT station_id, 2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(tlat - slat) / 2), 2) + cos(radians(slat)) * cos(radians(tlat)) * pow(sin(radians(tlon - slon) / 2), 2)))) AS distance_km, exp(-pow((2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(tlat - slat) / 2), 2) + cos(radians(slat)) * cos(radians(tlat)) * pow(sin(radians(tlon - slon) / 2), 2))))) / 1000.0, 2)) AS w_distance FROM s
