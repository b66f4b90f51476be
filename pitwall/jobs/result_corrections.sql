-- uses: checked_result_files
WITH readable AS (
    SELECT race_id, file_id, received_at, doc -> '$.raceStats.raceRanking.entries[*]' AS entries,
        lag(file_id) OVER (PARTITION BY race_id ORDER BY received_at, file_id) AS previous_file_id
    FROM checked_result_files WHERE fault IS NULL
), ranked AS (
    SELECT file_id, (e ->> 'playerIndex')::INTEGER AS driver_index, n::INTEGER AS position,
        (e ->> 'time')::BIGINT AS ticks, (e ->> 'lapsCompleted')::INTEGER AS laps,
        (e ->> 'lastCheckpoint')::INTEGER AS cp
    FROM readable, unnest(entries) WITH ORDINALITY AS t(e, n)
    WHERE driver_index IS NOT NULL
    QUALIFY n = min(n) OVER (PARTITION BY file_id, driver_index)
), earlier AS (
    SELECT readable.file_id, ranked.* EXCLUDE (file_id) FROM readable JOIN ranked ON ranked.file_id = previous_file_id
)
SELECT race_id, file_id, previous_file_id, received_at, driver_index,
    CASE WHEN a.position IS NULL THEN 'added' WHEN b.position IS NULL THEN 'removed'
        WHEN (a.ticks, a.laps, a.cp) IS DISTINCT FROM (b.ticks, b.laps, b.cp) THEN 'amended'
        WHEN a.position <> b.position THEN 'moved' END AS change,
    a.position AS old_position, b.position AS new_position, a.ticks / 10000 AS old_time, b.ticks / 10000 AS new_time,
    a.laps AS old_laps, b.laps AS new_laps
FROM earlier a
FULL JOIN ranked b USING (file_id, driver_index)
JOIN readable USING (file_id)
WHERE previous_file_id IS NOT NULL AND change IS NOT NULL
