-- uses: feed_lap_details
SELECT track_id, vehicle_guid, count(*) AS lap_count, count(DISTINCT race_id) AS race_count,
    avg(fuel_used / max_fuel * 100) AS mean_burn, max(fuel_used / max_fuel * 100) AS max_burn,
    100 / mean_burn AS laps_per_tank
FROM feed_lap_details
JOIN races USING (race_id)
JOIN race_entrants USING (race_id, driver_index)
WHERE fuel_used > 0 AND max_fuel > 0 AND vehicle_guid IS NOT NULL
GROUP BY track_id, vehicle_guid
