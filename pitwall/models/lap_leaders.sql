-- Every entrant at every lap that a leader completed, with whether they led it and whether they went on to win.
WITH winners AS (
    SELECT race_id, first(driver_index ORDER BY entry_index, driver_index) AS winner
    FROM ranking_entries GROUP BY race_id
), leaders AS (
    SELECT race_id, lap - 1 AS lap, first(driver_index ORDER BY cp_ticks, driver_index) AS leader
    FROM checkpoint_times WHERE cp = 0 AND cp_ticks IS NOT NULL GROUP BY ALL
)
SELECT race_id, lap, driver_index, utc_start_time >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AS is_test,
    driver_index = winner AS won, driver_index = leader AS led
FROM races JOIN winners USING (race_id) JOIN leaders USING (race_id) JOIN race_entrants USING (race_id)
WHERE NOT hotlapping AND lap BETWEEN 1 AND max_laps - 1
QUALIFY bool_or(won) OVER (PARTITION BY race_id)
