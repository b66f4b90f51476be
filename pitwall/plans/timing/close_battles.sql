-- uses: competitive_lap_ends
WITH chases AS (
    SELECT a.race_id, a.driver_index AS chaser, b.driver_index AS defender, a.lap, a.ticks - b.ticks AS gap,
        a.lap - row_number() OVER (PARTITION BY a.race_id, a.driver_index, b.driver_index ORDER BY a.lap) AS run
    FROM competitive_lap_ends a
    JOIN competitive_lap_ends b ON b.race_id = a.race_id AND b.lap = a.lap AND b.place = a.place - 1
    WHERE a.ticks - b.ticks <= 10000
), battles AS (
    SELECT race_id, chaser, defender, min(lap) AS first_lap, max(lap) AS last_lap, avg(gap) / 10000 AS mean_gap
    FROM chases
    GROUP BY race_id, chaser, defender, run
    HAVING count(*) >= 3
)
SELECT b.*, c.ticks < d.ticks AS got_past
FROM battles b
LEFT JOIN competitive_lap_ends c ON c.race_id = b.race_id AND c.driver_index = chaser AND c.lap = last_lap + 1
LEFT JOIN competitive_lap_ends d ON d.race_id = b.race_id AND d.driver_index = defender AND d.lap = last_lap + 1
