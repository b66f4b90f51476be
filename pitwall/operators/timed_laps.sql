-- uses: timed_passes
SELECT a.race_id, a.driver_index, a.lap, b.cp_ticks - a.cp_ticks AS ticks, b.cp_ticks AS close_ticks,
    a.lap_c_flag AS c_flag, greatest(a.sent_at, b.sent_at) AS known_at
FROM timed_passes a
JOIN timed_passes b ON b.race_id = a.race_id AND b.driver_index = a.driver_index AND b.lap = a.lap + 1
WHERE a.cp = 0 AND b.cp = 0 AND b.cp_ticks > a.cp_ticks
