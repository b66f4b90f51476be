-- uses: logged_boundaries
SELECT a.race_id, a.driver_id, b.laps AS lap, a.time AS time_start, b.time AS time_end,
    a.tire_compound AS tire_compound_start, a.line_no AS opening_line, b.line_no AS closing_line
FROM logged_boundaries a
JOIN logged_boundaries b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.laps = a.laps + 1
WHERE b.laps > 0 AND b.timeline_no > a.timeline_no
