-- uses: race_results
SELECT r.*, file_id, least(delivery_no, 2)::INTEGER AS run_no
FROM race_results r
JOIN current_documents USING (race_id)
JOIN (
    SELECT file_id, row_number() OVER (PARTITION BY race_id ORDER BY received_at, file_id) AS delivery_no
    FROM checked_result_files
) USING (file_id)
