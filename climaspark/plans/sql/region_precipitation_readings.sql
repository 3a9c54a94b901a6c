-- Raw precipitation readings of the county's stations.
SELECT station_id, obs_date, obs_time, precipitation, quality
FROM precipitation_obs
WHERE station_id IN (SELECT station_id FROM county_station_list)
