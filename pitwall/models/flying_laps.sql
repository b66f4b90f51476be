-- The laps from which pace factors and driving styles are learnt.
-- uses: timed_laps
SELECT race_id, ticks, c_flag, hotlapping, track_id::TEXT AS track, vehicle_guid AS vehicle, steam_id::TEXT AS player
FROM timed_laps
JOIN races USING (race_id)
LEFT JOIN race_entrants USING (race_id, driver_index)
WHERE lap > 1 AND c_flag IS NOT NULL
