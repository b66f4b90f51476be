-- uses: feed_lap_details
WITH laps AS (
    SELECT race_id, driver_index, lap, time_end - time_start AS ticks, is_inlap OR is_outlap AS pitted,
        EXISTS (SELECT 1 FROM checkpoint_times c WHERE c.race_id = d.race_id AND c.driver_index = d.driver_index
            AND c.lap = d.lap AND lap_c_flag & 1 = 1) AS hit
    FROM feed_lap_details d JOIN races USING (race_id) WHERE NOT hotlapping
), winners AS (
    SELECT race_id, first(driver_index ORDER BY entry_index, driver_index) AS winner FROM ranking_entries GROUP BY race_id
), losses AS (
    SELECT race_id, own.driver_index, winner, own.ticks - best.ticks AS loss,
        CASE WHEN own.pitted OR best.pitted THEN 'pit' WHEN lap = 1 THEN 'start'
            WHEN own.hit OR best.hit THEN 'collision' ELSE 'pace' END AS cause
    FROM laps own JOIN laps best USING (race_id, lap) JOIN winners USING (race_id)
    WHERE best.driver_index = winner AND own.driver_index <> winner
)
SELECT race_id, driver_index, winner, count(*) AS shared_laps,
    sum(if(cause = 'start', loss, 0)) / 10000 AS start_loss, sum(if(cause = 'pit', loss, 0)) / 10000 AS pit_loss,
    sum(if(cause = 'collision', loss, 0)) / 10000 AS collision_loss, sum(if(cause = 'pace', loss, 0)) / 10000 AS pace_loss,
    sum(loss) / 10000 AS total_loss
FROM losses GROUP BY ALL
