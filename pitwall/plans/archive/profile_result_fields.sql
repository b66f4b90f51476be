-- uses: checked_result_files
-- Holds for keys that need no quoting and are not repeated within an object.
WITH used AS (
    SELECT * FROM checked_result_files WHERE fault IS NULL OR fault = 'wrong_type'
), nodes AS (
    SELECT file_id, received_at, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type
    FROM used, json_tree(doc) AS node WHERE node.fullkey <> '$'
), absent AS (
    SELECT path, (SELECT count(*) FROM used) - count(DISTINCT file_id) AS files_without FROM nodes GROUP BY path
)
SELECT path, json_type, count(*) AS value_count, count(DISTINCT file_id) AS file_count, files_without,
    min(received_at) AS first_seen, max(received_at) AS last_seen, min(file_id) AS example_file_id
FROM nodes JOIN absent USING (path) GROUP BY ALL
