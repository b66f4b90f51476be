-- uses: timed_passes
WITH rebased AS (
    SELECT *, cp_ticks - first(cp_ticks) OVER (PARTITION BY race_id, driver_index ORDER BY lap, cp) AS elapsed
    FROM timed_passes
), ends AS (
    SELECT race_id, driver_index, lap - 1 AS lap, elapsed,
        dense_rank() OVER (PARTITION BY race_id, lap ORDER BY elapsed)::INTEGER AS position_end
    FROM rebased
    WHERE cp = 0 AND elapsed <> 0
)
SELECT race_id, driver_index, lap, (elapsed - lag(elapsed, 1, 0) OVER own) / 10000 AS lap_time, lap_c_flag AS c_flag,
    lag(elapsed, 1, 0) OVER own / 10000 AS time_start, elapsed / 10000 AS time_end,
    lag(position_end, 1, start_position) OVER own AS position_start, position_end
FROM ends
LEFT JOIN (SELECT DISTINCT * FROM checkpoint_times WHERE cp = 0) USING (race_id, driver_index, lap)
LEFT JOIN race_entrants USING (race_id, driver_index)
WINDOW own AS (PARTITION BY race_id, driver_index ORDER BY lap)
