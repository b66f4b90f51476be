SELECT regexp_replace(file_name, '(\.details\.log|\.log|\.json)$', '') AS race_id, file_id, file_text
FROM log_files
WHERE file_text <> ''
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY received_at DESC, file_id DESC) = 1
