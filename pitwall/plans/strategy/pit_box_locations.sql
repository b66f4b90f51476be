-- uses: feed_lap_details
SELECT track_id, count(*) FILTER (2 * event_ticks > time_start + time_end) AS stops_before,
    count(*) - stops_before AS stops_after,
    CASE sign(stops_before - stops_after) WHEN 1 THEN 'before' WHEN -1 THEN 'after' ELSE 'unclear' END AS side,
    greatest(stops_before, stops_after) / count(*) AS agreement
FROM (SELECT DISTINCT *, laps + 1 AS lap FROM car_events WHERE event_type = 'PitIn')
JOIN feed_lap_details USING (race_id, driver_index, lap)
JOIN races USING (race_id)
GROUP BY track_id
