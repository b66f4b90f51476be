-- Every result file with the fault that makes it unreadable, if any.
WITH expected AS (
    SELECT '$.' || unnest(paths) AS path, kind FROM (VALUES
        ('text', ['utcStartTime', 'host', 'eventType', 'finishedState', 'level.name', 'level.guid', 'level.makerId',
            'level.levelType', 'players[].player.name', 'players[].player.id', 'players[].player.clan',
            'players[].player.flag', 'players[].vehicle.name', 'players[].vehicle.guid']),
        ('int', ['players[].player.localIndex', 'players[].startPosition']),
        ('BOOLEAN', ['players[].player.ai']),
        ('OBJECT', ['level', 'players[]', 'players[].player', 'players[].vehicle', 'raceStats']),
        ('ARRAY', ['players'])) AS t(kind, paths)
    UNION ALL
    SELECT '$.raceStats.' || unnest(paths), kind FROM (VALUES
        ('int', ['maxLaps', 'raceRanking.entries[].playerIndex', 'raceRanking.entries[].lapsCompleted',
            'raceRanking.entries[].lastCheckpoint', 'lapRanking.entries[].playerIndex', 'lapRanking.entries[].lap',
            'lapRanking.entries[].cFlags', 'checkpoints.checkpointToSector[]', 'checkpoints.sectorToCheckpoint[]',
            'playerStats[].lapsToFinish', 'playerStats[].checkpointTimes[].cFlags']),
        ('bigint', ['maxTimeWithoutStartTime', 'startTime', 'raceRanking.entries[].time', 'lapRanking.entries[].time',
            'playerStats[].startTime', 'playerStats[].checkpointTimes[].times[]']),
        ('BOOLEAN', ['hotlapping']),
        ('OBJECT', ['raceRanking', 'raceRanking.entries[]', 'lapRanking', 'lapRanking.entries[]', 'checkpoints',
            'playerStats[]', 'playerStats[].checkpointTimes[]']),
        ('ARRAY', ['raceRanking.entries', 'lapRanking.entries', 'checkpoints.checkpointToSector',
            'checkpoints.sectorToCheckpoint', 'playerStats', 'playerStats[].checkpointTimes',
            'playerStats[].checkpointTimes[].times'])) AS t(kind, paths)
), files AS (
    SELECT *, regexp_replace(file_name, '(\.details\.log|\.log|\.json)$', '') AS race_id,
        CASE WHEN json_valid(file_text) THEN file_text END::JSON AS doc
    FROM result_files
), mistyped AS (
    SELECT file_id
    FROM files, json_tree(doc) AS node
    JOIN expected ON expected.path = regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g')
    WHERE node.type <> 'NULL' AND NOT CASE kind
        WHEN 'text' THEN node.type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        WHEN 'int' THEN node.type IN ('BIGINT', 'UBIGINT') AND try_cast(node.atom AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN node.type IN ('BIGINT', 'UBIGINT') AND try_cast(node.atom AS BIGINT) IS NOT NULL
        ELSE node.type = kind END
)
SELECT file_id, race_id, received_at, doc,
    CASE WHEN file_text IS NULL OR regexp_full_match(file_text, '[\t-\r\x85\pZ]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN file_id IN (SELECT file_id FROM mistyped) THEN 'wrong_type' END AS fault
FROM files
