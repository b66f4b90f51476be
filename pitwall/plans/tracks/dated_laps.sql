-- uses: timed_laps
SELECT l.*, track_id, steam_id, utc_start_time + to_microseconds(close_ticks * 100) AS set_at
FROM timed_laps l
JOIN races USING (race_id)
LEFT JOIN race_entrants USING (race_id, driver_index)
