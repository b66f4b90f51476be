-- The latest lap boundary of each driver and lap counter.
-- uses: telemetry_events
SELECT *, count(*) OVER (PARTITION BY race_id, driver_id, laps) AS boundary_count
FROM telemetry_events
WHERE type NOT IN ('PitIn', 'PitOut')
QUALIFY timeline_no = max(timeline_no) OVER (PARTITION BY race_id, driver_id, laps)
