SELECT *, entry_index + 1 AS place, place <= 3 AS podium
FROM ranking_entries
JOIN race_entrants USING (race_id, driver_index)
JOIN races USING (race_id)
WHERE steam_id IS NOT NULL AND NOT hotlapping
QUALIFY row_number() OVER (PARTITION BY race_id, steam_id ORDER BY entry_index, driver_index) = 1
