-- uses: tire_stints
SELECT track_id, max_laps, strategy, count(*) AS drives, count(*) FILTER (entry_index = 0) AS wins,
    avg(entry_index + 1) AS mean_place, min(finish_ticks) / 10000 AS best_finish_time
FROM (
    SELECT race_id, driver_index,
        string_agg(coalesce(lower(compound_name), 'unknown'), '>' ORDER BY stint_no) AS strategy
    FROM tire_stints
    GROUP BY ALL
)
JOIN ranking_entries USING (race_id, driver_index)
JOIN races USING (race_id)
WHERE NOT hotlapping AND laps_completed = max_laps
GROUP BY ALL
