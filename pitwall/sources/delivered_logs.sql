-- Every usable log as a race of its own.
SELECT file_id::VARCHAR AS race_id, file_id, file_text FROM log_files WHERE file_text <> ''
