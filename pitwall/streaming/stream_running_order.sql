-- uses: timed_passes
SELECT *, dense_rank() OVER (PARTITION BY race_id ORDER BY lap DESC, cp DESC, cp_ticks)::INTEGER AS position,
    max(lap) OVER (PARTITION BY race_id) - lap AS laps_down
FROM (
    SELECT race_id, driver_index, lap, cp, cp_ticks
    FROM timed_passes
    JOIN races USING (race_id)
    WHERE NOT hotlapping
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_index ORDER BY lap DESC, cp DESC) = 1
)
