SELECT CASE grouping(month, track_type, track_id) WHEN 0 THEN 'track' WHEN 1 THEN 'type' WHEN 3 THEN 'month' ELSE 'all'
    END AS grain, month, track_type, track_id, count(DISTINCT race_id) AS race_count,
    count(driver_index) AS entry_count,
    count(*) FILTER (ai) AS ai_entries, count(DISTINCT steam_id) AS players
FROM (
    SELECT date_trunc('month', make_timestamp(epoch_us(utc_start_time)))::DATE AS month,
        coalesce(track_type, 'unknown') AS track_type, track_id, race_id, driver_index, ai, steam_id
    FROM races
    LEFT JOIN tracks USING (track_id)
    LEFT JOIN race_entrants USING (race_id)
)
GROUP BY ROLLUP (month, track_type, track_id)
HAVING count(*) > 0
