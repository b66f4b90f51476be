-- uses: timed_passes
WITH legs AS (
    SELECT a.race_id, a.driver_index, a.lap, a.cp, track_id, b.cp_ticks - a.cp_ticks AS ticks
    FROM timed_passes a
    JOIN races USING (race_id)
    JOIN timed_passes b ON b.race_id = a.race_id AND b.driver_index = a.driver_index AND b.lap = a.lap
        AND b.cp = a.cp + 1
)
SELECT legs.* EXCLUDE (ticks), ticks / 10000 AS leg_time, norm / 10000 AS median_time
FROM legs
JOIN (SELECT track_id, cp, median(ticks) AS norm FROM legs GROUP BY ALL HAVING count(*) >= 20) USING (track_id, cp)
WHERE ticks < norm / 2
