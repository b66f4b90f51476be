-- uses: timed_passes
SELECT race_id, driver_index, lap - 1 AS lap, cp_ticks AS ticks,
    row_number() OVER (PARTITION BY race_id, lap ORDER BY cp_ticks, driver_index) AS place
FROM timed_passes
JOIN races USING (race_id)
WHERE NOT hotlapping AND cp = 0 AND lap > 1
