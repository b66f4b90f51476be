-- uses: timed_laps
SELECT track_id, collision, draft, count(*) AS lap_count,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS lap_share, avg(ticks / clean_pace) AS relative_time
FROM (
    SELECT track_id, ticks, (c_flag & 1) <> 0 AS collision, (c_flag & 2) <> 0 AS draft,
        avg(ticks) FILTER (c_flag = 0) OVER (PARTITION BY race_id, driver_index) AS clean_pace
    FROM timed_laps
    JOIN races USING (race_id)
    WHERE lap > 1 AND c_flag IS NOT NULL
)
GROUP BY track_id, collision, draft
