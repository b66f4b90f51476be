-- uses: feed_lap_details
SELECT race_id, driver_index, lap, time_start, time_end, lap_time, tire_compound_start, is_inlap, is_outlap,
    tire_perc_avg, fuel_perc_avg, hit_points_avg, fuel_used, tire_used
FROM feed_lap_details
