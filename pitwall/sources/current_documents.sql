-- uses: checked_result_files
SELECT race_id, file_id, doc
FROM checked_result_files
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY received_at DESC, file_id DESC) = 1
