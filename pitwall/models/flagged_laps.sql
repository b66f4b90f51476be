-- The laps with a collision flag, each of which attribute_collisions has to report.
-- uses: timed_passes
SELECT DISTINCT race_id, driver_index, lap
FROM timed_passes
JOIN races USING (race_id)
WHERE NOT hotlapping AND (lap_c_flag & 1) <> 0
