SELECT DISTINCT i.race_id, i.driver_index, i.laps, i.line_no AS in_line_no, o.line_no AS out_line_no,
    (o.event_ticks - i.event_ticks) / 10000 AS duration
FROM car_events i
LEFT JOIN car_events o ON o.race_id = i.race_id AND o.driver_index = i.driver_index AND o.laps = i.laps
    AND o.event_type = 'PitOut' AND o.event_ticks - i.event_ticks BETWEEN 0 AND 600000
WHERE i.event_type = 'PitIn'
