-- The seconds that finishers really took, against which recommended strategies are sanity-checked.
SELECT track_id, max_laps, median(finish_ticks - countdown_ticks) / 10000 AS driven
FROM ranking_entries
JOIN races USING (race_id)
WHERE laps_completed = max_laps
GROUP BY ALL
