-- uses: regular_laps
WITH stops AS (
    SELECT track_id, (i.time_end - i.time_start) + (o.time_end - o.time_start) - 2 * usual AS loss
    FROM feed_lap_details i
    JOIN races USING (race_id)
    JOIN (SELECT race_id, driver_index, median(time_end - time_start) AS usual FROM regular_laps GROUP BY ALL)
        USING (race_id, driver_index)
    JOIN feed_lap_details o ON o.race_id = i.race_id AND o.driver_index = i.driver_index AND o.lap = i.lap + 1
    WHERE i.lap > 1 AND i.is_inlap AND NOT i.is_outlap AND o.is_outlap AND NOT o.is_inlap
)
SELECT track_id, count(*) AS stop_count, avg(loss) / 10000 AS mean_loss, median(loss) / 10000 AS median_loss
FROM stops
GROUP BY ALL
