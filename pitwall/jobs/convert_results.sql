-- uses: event_summary, result_drivers, race_results, fastest_laps, checkpoint_results, lap_results
SELECT race_id, table_name, count(n) AS row_count
FROM (
    SELECT race_id, unnest(['event_summary', 'result_drivers', 'race_results', 'fastest_laps', 'checkpoint_results',
        'lap_results']) AS table_name
    FROM current_documents
)
LEFT JOIN (
    SELECT race_id, 'event_summary' AS table_name, 1 AS n FROM event_summary
    UNION ALL SELECT race_id, 'result_drivers', 1 FROM result_drivers
    UNION ALL SELECT race_id, 'race_results', 1 FROM race_results
    UNION ALL SELECT race_id, 'fastest_laps', 1 FROM fastest_laps
    UNION ALL SELECT race_id, 'checkpoint_results', 1 FROM checkpoint_results
    UNION ALL SELECT race_id, 'lap_results', 1 FROM lap_results
) USING (race_id, table_name)
GROUP BY ALL
