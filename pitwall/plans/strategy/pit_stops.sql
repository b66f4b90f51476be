WITH pit_events AS (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_index ORDER BY event_ticks, line_no) AS n
    FROM (SELECT DISTINCT * FROM car_events WHERE event_type IN ('PitIn', 'PitOut'))
)
SELECT i.race_id, i.driver_index,
    row_number() OVER (PARTITION BY i.race_id, i.driver_index ORDER BY i.n)::INTEGER AS stop_no,
    i.laps, i.event_ticks AS in_ticks, i.tire_compound AS compound_in,
    (o.event_ticks - i.event_ticks) / 10000 AS duration,
    o.fuel - i.fuel AS fuel_added, o.hit_points - i.hit_points AS hit_points_repaired, o.tire_compound AS compound_out,
    CASE WHEN o.n IS NOT NULL THEN (o.tire_wear < i.tire_wear OR o.tire_compound <> i.tire_compound) IS TRUE
        END AS tires_changed
FROM pit_events i
LEFT JOIN pit_events o
    ON o.race_id = i.race_id AND o.driver_index = i.driver_index AND o.n = i.n + 1 AND o.event_type = 'PitOut'
WHERE i.event_type = 'PitIn'
