-- uses: current_documents, current_logs
WITH delivered AS (
    SELECT regexp_replace(file_name, '(\.details\.log|\.log|\.json)$', '') AS race_id,
        count(*) FILTER (is_result) AS result_deliveries, count(*) FILTER (NOT is_result) AS log_deliveries
    FROM (SELECT file_name, true AS is_result FROM result_files UNION ALL SELECT file_name, false FROM log_files)
    GROUP BY ALL
), described AS (
    SELECT race_id, file_id, doc ->> 'utcStartTime' AS began, doc ->> 'host' AS host, doc ->> '$.level.guid' AS guid
    FROM current_documents
)
SELECT delivered.*, d.file_id AS result_file_id, l.file_id AS log_file_id,
    CASE WHEN d.file_id IS NOT NULL AND l.file_id IS NOT NULL THEN 'both' WHEN d.file_id IS NOT NULL THEN 'result_only'
        WHEN l.file_id IS NOT NULL THEN 'log_only' ELSE 'unusable' END AS status,
    (SELECT arg_min(o.race_id, o.file_id) FROM described o
        WHERE o.began = d.began AND o.host = d.host AND o.guid = d.guid AND o.file_id < d.file_id) AS copy_of
FROM delivered
LEFT JOIN described d USING (race_id)
LEFT JOIN current_logs l USING (race_id)
