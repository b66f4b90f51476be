-- uses: logged_boundaries
SELECT b.race_id, b.driver_id, b.laps,
    CASE WHEN b.laps < 0 THEN 'negative' WHEN b.laps > 0 AND a.laps IS NULL THEN 'gap'
        WHEN b.laps > 0 AND a.timeline_no > b.timeline_no THEN 'backward'
        WHEN b.boundary_count > 1 THEN 'repeated' END AS fault,
    b.boundary_count, b.line_no
FROM logged_boundaries b
LEFT JOIN logged_boundaries a ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND a.laps = b.laps - 1
WHERE fault IS NOT NULL
