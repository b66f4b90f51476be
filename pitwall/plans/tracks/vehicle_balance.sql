-- uses: timed_laps
WITH clean AS (
    SELECT race_id, track_id, vehicle_guid, ticks
    FROM timed_laps
    JOIN races USING (race_id)
    JOIN race_entrants USING (race_id, driver_index)
    WHERE c_flag = 0 AND lap > 1 AND vehicle_guid IS NOT NULL AND NOT hotlapping
)
SELECT track_id, vehicle_guid, count(*) AS race_count, sum(laps)::BIGINT AS lap_count, avg(own / field) AS pace_ratio
FROM (SELECT race_id, track_id, vehicle_guid, count(*) AS laps, median(ticks) AS own FROM clean GROUP BY ALL)
JOIN (SELECT race_id, median(ticks) AS field
    FROM clean GROUP BY ALL HAVING count(DISTINCT vehicle_guid) > 1) USING (race_id)
GROUP BY ALL
