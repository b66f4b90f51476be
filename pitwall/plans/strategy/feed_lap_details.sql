WITH snapshots AS (
    SELECT e.*, 100 - tire_wear / nullif(max_wear, 0) * 100 AS tire_left,
        fuel / CASE WHEN max_fuel > 0 THEN max_fuel ELSE 1 END * 100 AS fuel_left,
        row_number() OVER (PARTITION BY race_id ORDER BY line_no) AS logged_no,
        row_number() OVER (PARTITION BY race_id ORDER BY event_ticks, line_no) AS n
    FROM (SELECT DISTINCT * FROM car_events) e
    LEFT JOIN race_compounds USING (race_id, tire_compound)
    LEFT JOIN races USING (race_id)
), boundaries AS (
    SELECT * FROM snapshots
    WHERE event_type NOT IN ('PitIn', 'PitOut')
    QUALIFY n = max(n) OVER (PARTITION BY race_id, driver_index, laps)
), completed AS (
    SELECT a.race_id, a.driver_index, b.laps AS lap, a.event_ticks AS time_start, b.event_ticks AS time_end,
        a.n AS opening, b.n AS closing,
        rank() OVER (PARTITION BY a.race_id, b.laps ORDER BY b.event_ticks)::INTEGER AS position_end
    FROM boundaries a
    JOIN boundaries b ON b.race_id = a.race_id AND b.driver_index = a.driver_index AND b.laps = a.laps + 1
    WHERE b.laps > 0 AND b.n > a.n
), booked AS (
    SELECT l.race_id, l.driver_index,
        laps + (2 * event_ticks > time_start + time_end)::INTEGER + (event_type = 'PitOut')::INTEGER AS lap,
        max(n) FILTER (event_type = 'PitIn') AS pit_in, max(n) FILTER (event_type = 'PitOut') AS pit_out
    FROM snapshots p
    JOIN completed l ON l.race_id = p.race_id AND l.driver_index = p.driver_index AND l.lap = p.laps + 1
    WHERE event_type IN ('PitIn', 'PitOut')
    GROUP BY ALL
), lap_rows AS (
    SELECT * FROM completed
    LEFT JOIN booked USING (race_id, driver_index, lap)
    LEFT JOIN (SELECT race_id, driver_index, max(logged_no)::INTEGER AS grid FROM snapshots WHERE event_type = 'Start'
        GROUP BY ALL) USING (race_id, driver_index)
)
SELECT l.race_id, l.driver_index, time_start, time_end, lap, s.tire_compound AS tire_compound_start,
    s.tire_wear AS tire_wear_start, e.tire_wear AS tire_wear_end, s.tire_left AS tire_perc_start,
    e.tire_left AS tire_perc_end, s.fuel AS fuel_used_start, e.fuel AS fuel_used_end, s.fuel_left AS fuel_perc_start,
    e.fuel_left AS fuel_perc_end, s.hit_points AS hit_points_start, e.hit_points AS hit_points_end,
    pit_in IS NOT NULL AS is_inlap, pit_out IS NOT NULL AS is_outlap, (s.tire_left + e.tire_left) / 2 AS tire_perc_avg,
    (s.fuel_left + e.fuel_left) / 2 AS fuel_perc_avg, (s.hit_points + e.hit_points) / 2 AS hit_points_avg,
    s.fuel - e.fuel AS fuel_used, e.tire_wear - s.tire_wear AS tire_used, (time_end - time_start) / 10000 AS lap_time,
    CASE WHEN lap = 1 THEN grid
        ELSE lag(position_end) OVER (PARTITION BY l.race_id, l.driver_index ORDER BY lap) END AS position_start,
    position_end
FROM lap_rows l
JOIN snapshots s ON s.race_id = l.race_id AND s.n = coalesce(pit_out, opening)
JOIN snapshots e ON e.race_id = l.race_id AND e.n = coalesce(pit_in, closing)
