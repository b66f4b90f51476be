-- uses: race_results, fastest_laps, lap_results
SELECT race_id, driver_index, listed_laps, coalesce(laps, 0) AS measured_laps, listed_best, measured_best,
    coalesce(listed_laps = measured_laps, false) AS laps_agree,
    listed_best IS NOT DISTINCT FROM measured_best AS best_agrees
FROM (SELECT race_id, driver_index, first(laps_completed ORDER BY entry_index) AS listed_laps
    FROM race_results GROUP BY ALL)
FULL JOIN (SELECT race_id, driver_index, min(lap_time) AS listed_best FROM fastest_laps GROUP BY ALL)
    USING (race_id, driver_index)
FULL JOIN (SELECT race_id, driver_index, count(*) AS laps, min(lap_time) AS measured_best FROM lap_results GROUP BY ALL)
    USING (race_id, driver_index)
WHERE driver_index IS NOT NULL
