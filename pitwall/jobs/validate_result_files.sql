-- uses: checked_result_files, current_documents
SELECT file_id, race_id,
    coalesce(fault, CASE WHEN file_id IN (SELECT file_id FROM current_documents) THEN 'current' ELSE 'superseded' END)
        AS status,
    CASE WHEN fault IS NULL THEN 0 IN (
        len(doc -> '$.players[*]'), len(doc -> '$.raceStats.raceRanking.entries[*]'),
        len(doc -> '$.raceStats.lapRanking.entries[*]'), len(doc -> '$.raceStats.playerStats[*]')) END AS incomplete
FROM checked_result_files
