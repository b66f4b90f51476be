-- uses: feed_lap_details
WITH marked AS (
    SELECT *, is_outlap OR lap = min(lap) OVER (PARTITION BY race_id, driver_index) AS opens FROM feed_lap_details
), stints AS (
    SELECT race_id, driver_index, stint_no, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS lap_count,
        first(tire_compound_start ORDER BY lap) AS tire_compound, avg(lap_time) AS mean_lap_time,
        min(lap_time) AS best_lap_time, sum(tire_used) AS tire_used, sum(fuel_used) AS fuel_used
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY race_id, driver_index ORDER BY lap)::INTEGER AS stint_no
        FROM marked)
    GROUP BY ALL
)
SELECT race_id, driver_index, stint_no, first_lap, last_lap, lap_count, tire_compound, compound_name, mean_lap_time,
    best_lap_time, tire_used, fuel_used
FROM stints
LEFT JOIN race_compounds USING (race_id, tire_compound)
