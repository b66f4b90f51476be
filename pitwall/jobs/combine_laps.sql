-- uses: lap_results, lap_details, result_drivers
SELECT race_id, driver_index, lap,
    CASE WHEN l.lap IS NULL THEN 'result' WHEN r.lap IS NULL THEN 'log' ELSE 'both' END AS found_in, name, steam_id,
    r.lap_time AS result_lap_time, r.position_end AS result_position, c_flag, l.lap_time AS log_lap_time,
    l.position_end AS log_position, tire_compound_start, tire_perc_avg, fuel_used, hit_points_avg, is_inlap, is_outlap
FROM lap_results r
FULL JOIN (SELECT *, driver_id AS driver_index FROM lap_details) l USING (race_id, driver_index, lap)
LEFT JOIN (SELECT *, "index" AS driver_index FROM result_drivers) USING (race_id, driver_index)
