-- uses: lap_results
SELECT l.*, file_id FROM lap_results l JOIN current_documents USING (race_id)
