-- uses: delivered_logs AS current_logs, telemetry_events, log_rejects, logged_laps
WITH measured AS (
    SELECT file_id, received_at, regexp_replace(file_name, '(\.details\.log|\.log|\.json)$', '') AS race,
        coalesce(file_text, '') = '' AS is_empty,
        (SELECT count(*) FROM telemetry_events WHERE race_id = file_id::VARCHAR) AS event_count,
        (SELECT count(*) FROM log_rejects WHERE race_id = file_id::VARCHAR) AS bad_lines,
        (SELECT count(*) FROM logged_laps WHERE race_id = file_id::VARCHAR) AS lap_count
    FROM log_files
)
SELECT file_id, race AS race_id,
    CASE WHEN is_empty THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY race, is_empty ORDER BY received_at DESC, file_id DESC) = 1 THEN 'current'
        ELSE 'superseded' END AS status,
    CASE WHEN is_empty THEN 'empty' WHEN event_count = 0 THEN 'no_events'
        WHEN max(event_count) OVER (PARTITION BY race ORDER BY received_at, file_id) > event_count THEN 'shrunk'
        WHEN lap_count = 0 THEN 'no_laps' END AS fault,
    event_count, bad_lines, lap_count
FROM measured
