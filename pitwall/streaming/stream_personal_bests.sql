-- uses: dated_laps
SELECT track_id, steam_id, ticks / 10000 AS best_lap, race_id, driver_index, lap,
    count(*) OVER (PARTITION BY track_id, steam_id) AS clean_laps
FROM dated_laps
WHERE c_flag = 0 AND steam_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, steam_id ORDER BY ticks, race_id, driver_index, lap) = 1
