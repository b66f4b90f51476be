-- uses: log_tokens
SELECT race_id, tank AS max_fuel, CASE WHEN tank > 0 THEN tank ELSE 1 END AS fuel_capacity
FROM current_logs
LEFT JOIN (
    SELECT race_id, arg_max(numbers[2], line_no) AS tank
    FROM log_tokens
    WHERE kind = 'max_fuel' AND numbers[2] IS NOT NULL
    GROUP BY ALL
) USING (race_id)
