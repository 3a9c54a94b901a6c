-- County-list stations listed twice, missing from the registry, or differing from it.
SELECT c.station_id, COUNT(*) AS n_listed,
       BOOL_OR(r.station_id IS NOT NULL) AS in_registry,
       BOOL_OR(r.station_id IS NOT NULL AND (
         c.station_name IS DISTINCT FROM r.station_name OR
         c.measurement_height IS DISTINCT FROM r.measurement_height OR
         c.latitude IS DISTINCT FROM r.latitude OR
         c.longitude IS DISTINCT FROM r.longitude OR
         c.readings_from IS DISTINCT FROM r.readings_from OR
         c.readings_to IS DISTINCT FROM r.readings_to OR
         c.elevation IS DISTINCT FROM r.elevation)) AS differs
FROM county_station_list c LEFT JOIN station_registry r ON r.station_id = c.station_id
GROUP BY 1
HAVING COUNT(*) > 1 OR NOT BOOL_OR(r.station_id IS NOT NULL) OR BOOL_OR(r.station_id IS NOT NULL AND (
         c.station_name IS DISTINCT FROM r.station_name OR
         c.measurement_height IS DISTINCT FROM r.measurement_height OR
         c.latitude IS DISTINCT FROM r.latitude OR
         c.longitude IS DISTINCT FROM r.longitude OR
         c.readings_from IS DISTINCT FROM r.readings_from OR
         c.readings_to IS DISTINCT FROM r.readings_to OR
         c.elevation IS DISTINCT FROM r.elevation))
