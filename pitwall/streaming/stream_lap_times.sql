-- uses: timed_laps
SELECT race_id, driver_index, lap, ticks / 10000 AS lap_time, c_flag, known_at FROM timed_laps
