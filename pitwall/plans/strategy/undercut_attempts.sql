-- uses: feed_lap_details
WITH attempts AS (
    SELECT s.race_id, s.driver_index AS attacker, r.driver_index AS rival, s.lap AS pit_lap,
        (SELECT min(lap) FROM feed_lap_details x
            WHERE x.race_id = r.race_id AND x.driver_index = r.driver_index AND x.is_inlap
                AND x.lap >= s.lap) AS rival_pit_lap,
        (a.time_end - r.time_end) / 10000 AS gap_before
    FROM feed_lap_details s
    JOIN races USING (race_id)
    JOIN feed_lap_details a ON a.race_id = s.race_id AND a.driver_index = s.driver_index AND a.lap = s.lap - 1
    JOIN feed_lap_details r ON r.race_id = a.race_id AND r.lap = a.lap AND r.position_end + 1 = a.position_end
    WHERE s.is_inlap AND NOT hotlapping
)
SELECT t.*, (a.time_end - r.time_end) / 10000 AS gap_after, a.time_end < r.time_end AS succeeded
FROM attempts t
JOIN feed_lap_details a ON a.race_id = t.race_id AND a.driver_index = attacker AND a.lap = rival_pit_lap + 1
JOIN feed_lap_details r ON r.race_id = t.race_id AND r.driver_index = rival AND r.lap = rival_pit_lap + 1
WHERE rival_pit_lap - pit_lap BETWEEN 1 AND 3
