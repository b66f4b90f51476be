-- uses: feed_lap_details
SELECT * FROM feed_lap_details WHERE lap > 1 AND lap_time > 0 AND NOT is_inlap AND NOT is_outlap
