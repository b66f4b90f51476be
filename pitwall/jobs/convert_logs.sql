-- uses: lap_details, log_drivers, tire_compounds
SELECT race_id, table_name, count(n) AS row_count
FROM (SELECT race_id, unnest(['lap_details', 'log_drivers', 'tire_compounds']) AS table_name FROM current_logs)
LEFT JOIN (
    SELECT race_id, 'lap_details' AS table_name, 1 AS n FROM lap_details
    UNION ALL SELECT race_id, 'log_drivers', 1 FROM log_drivers
    UNION ALL SELECT race_id, 'tire_compounds', 1 FROM tire_compounds
) USING (race_id, table_name)
GROUP BY ALL
