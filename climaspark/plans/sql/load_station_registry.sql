-- The registry with service periods typed as wall-clock timestamps.
SELECT station_id, station_name, measurement_height, latitude, longitude,
       CASE WHEN regexp_full_match(readings_from, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(readings_from, '%Y-%m-%d %H:%M:%S') END AS readings_from,
       CASE WHEN regexp_full_match(readings_to, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(readings_to, '%Y-%m-%d %H:%M:%S') END AS readings_to,
       elevation
FROM station_registry
