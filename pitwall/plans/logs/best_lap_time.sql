-- uses: telemetry_events
SELECT race_id, coalesce(min(ticks), 200000) AS best_lap_ticks, min(ticks) IS NULL AS is_fallback
FROM current_logs
LEFT JOIN (
    SELECT race_id, time - lag(time) OVER (PARTITION BY race_id, driver_id ORDER BY time) AS ticks
    FROM telemetry_events
    WHERE type = 'Lap'
) USING (race_id)
GROUP BY ALL
