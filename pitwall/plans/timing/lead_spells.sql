-- uses: competitive_lap_ends
WITH led AS (
    SELECT a.*, b.ticks - a.ticks AS margin,
        a.lap - row_number() OVER (PARTITION BY a.race_id, a.driver_index ORDER BY a.lap) AS run
    FROM competitive_lap_ends a
    LEFT JOIN competitive_lap_ends b ON b.race_id = a.race_id AND b.lap = a.lap AND b.place = 2
    WHERE a.place = 1
)
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY min(lap))::INTEGER AS spell_no, driver_index,
    min(lap) AS first_lap, max(lap) AS last_lap, max(margin) / 10000 AS largest_lead
FROM led
GROUP BY race_id, driver_index, run
