-- uses: dated_laps
SELECT track_id, (row_number() OVER track)::INTEGER AS record_no, race_id, driver_index, lap, steam_id,
    ticks / 10000 AS lap_time, (lag(ticks) OVER track - ticks) / 10000 AS improvement, set_at,
    lead(set_at) OVER track AS broken_at
FROM (
    SELECT * FROM dated_laps
    QUALIFY (ticks >= min(ticks) OVER (PARTITION BY track_id ORDER BY set_at, ticks, race_id, driver_index, lap
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
WINDOW track AS (PARTITION BY track_id ORDER BY set_at)
