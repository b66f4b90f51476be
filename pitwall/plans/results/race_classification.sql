-- uses: race_results, result_drivers, fastest_laps
SELECT r.race_id, r.entry_index + 1 AS position, r.driver_index, name, clan, vehicle_name, start_position,
    start_position - (r.entry_index + 1) AS places_gained, w.laps_completed - r.laps_completed AS laps_behind,
    CASE WHEN w.laps_completed = r.laps_completed AND w.last_checkpoint = r.last_checkpoint
        THEN ((r.finish_time * 10000)::BIGINT - (w.finish_time * 10000)::BIGINT) / 10000 END AS gap,
    best_lap, coalesce(best_position = 1, false) AS has_fastest_lap
FROM race_results r
JOIN race_results w ON w.race_id = r.race_id AND w.entry_index = 0
LEFT JOIN result_drivers d ON d.race_id = r.race_id AND d."index" = r.driver_index
LEFT JOIN (
    SELECT race_id, driver_index, min(lap_time) AS best_lap, min(position) AS best_position
    FROM fastest_laps GROUP BY ALL
) f ON f.race_id = r.race_id AND f.driver_index = r.driver_index
