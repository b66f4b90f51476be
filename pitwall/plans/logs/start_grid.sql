-- uses: telemetry_events
SELECT race_id, driver_id, (max(n) FILTER (type = 'Start'))::INTEGER AS grid_position, count(*) AS event_count
FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY line_no) AS n FROM telemetry_events)
GROUP BY ALL
