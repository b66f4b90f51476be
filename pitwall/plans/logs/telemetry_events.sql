-- uses: log_tokens, tire_compounds, max_fuel
WITH typed AS (
    SELECT race_id, line_no, longs[1] AS time, tokens[2] AS type, ints[3] AS driver_id, ints[4] AS laps,
        numbers[5] AS fuel, numbers[6] AS tire_wear, ints[7] AS tire_compound, ints[8] AS hit_points
    FROM log_tokens
    WHERE section = 'events' AND kind = 'data'
), slots AS (
    SELECT *, slot - count(*) OVER (PARTITION BY race_id) AS slot_from_end FROM tire_compounds
)
SELECT e.race_id, line_no, row_number() OVER (PARTITION BY e.race_id ORDER BY time, line_no)::INTEGER AS timeline_no,
    e.* EXCLUDE (race_id, line_no), 100 - tire_wear / nullif(max_wear, 0) * 100 AS tire_percentage,
    fuel / fuel_capacity * 100 AS fuel_percentage, hit_points / 100 AS health_percentage
FROM (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL) e
JOIN max_fuel USING (race_id)
LEFT JOIN slots s ON s.race_id = e.race_id AND tire_compound IN (slot, slot_from_end)
