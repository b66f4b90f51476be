SELECT *, finish_ticks < first(finish_ticks) OVER (PARTITION BY race_id ORDER BY entry_index, driver_index) AS retired
FROM ranking_entries
JOIN races USING (race_id)
WHERE NOT hotlapping AND finished_state = 'Finished'
