-- uses: lap_details
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY lap, driver_id)::INTEGER AS row_no, lap, driver_id,
    lap_time, position_end
FROM lap_details
