-- uses: telemetry_events, logged_laps
WITH placed AS (
    SELECT e.*, time_end - time < time - time_start AS before_line,
        laps + before_line::INTEGER + (type = 'PitOut')::INTEGER AS target_lap
    FROM telemetry_events e
    LEFT JOIN logged_laps l ON l.race_id = e.race_id AND l.driver_id = e.driver_id AND l.lap = e.laps + 1
    WHERE type IN ('PitIn', 'PitOut')
)
SELECT p.race_id, line_no, p.driver_id, type, before_line, target_lap,
    CASE WHEN target_lap IS NULL THEN 'unfinished_lap' WHEN l.lap IS NULL THEN 'no_target'
        WHEN timeline_no = max(timeline_no) OVER (PARTITION BY p.race_id, p.driver_id, type, target_lap) THEN 'applied'
        ELSE 'overridden' END AS outcome
FROM placed p
LEFT JOIN logged_laps l ON l.race_id = p.race_id AND l.driver_id = p.driver_id AND l.lap = p.target_lap
