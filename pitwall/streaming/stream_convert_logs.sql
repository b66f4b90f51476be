-- uses: lap_details
SELECT l.*, file_id FROM lap_details l JOIN current_logs USING (race_id)
