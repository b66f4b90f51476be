-- uses: current_documents
WITH races_read AS (
    SELECT race_id, (doc -> '$.raceStats.checkpoints.sectorToCheckpoint')::INTEGER[] AS sector_starts,
        (doc -> '$.raceStats.checkpoints.checkpointToSector')::INTEGER[] AS sectors,
        doc -> '$.raceStats.playerStats[*]' AS items
    FROM current_documents
), drivers AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INTEGER - 1 AS driver_index, unnest(items) AS stats
    FROM races_read
), laps AS (
    SELECT * EXCLUDE (stats), (stats ->> 'startTime')::BIGINT AS countdown,
        generate_subscripts(stats -> '$.checkpointTimes[*]', 1)::INTEGER AS lap,
        unnest(stats -> '$.checkpointTimes[*]') AS entry
    FROM drivers
)
SELECT * EXCLUDE (entry), (entry ->> 'cFlags')::INTEGER AS flags,
    generate_subscripts(entry -> '$.times[*]', 1)::INTEGER - 1 AS cp, unnest(entry ->> '$.times[*]')::BIGINT AS ticks
FROM laps
