-- uses: dated_laps
SELECT track_id, steam_id, (dense_rank() OVER track)::INTEGER AS position, ticks / 10000 AS best_lap,
    (ticks - min(ticks) OVER track) / 10000 AS gap, c_flag, race_id, set_at, lap_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY track_id, steam_id) AS lap_count
    FROM dated_laps
    WHERE steam_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, steam_id ORDER BY ticks, set_at, race_id, driver_index, lap) = 1
)
WINDOW track AS (PARTITION BY track_id ORDER BY ticks)
