-- uses: regular_laps
SELECT * FROM (
    SELECT race_id, driver_index, lap, lap_time, tire_compound_start,
        if(race_id IN (SELECT race_id FROM race_compounds), 100 - tire_perc_avg, 0) AS wear,
        if(max_fuel > 0, fuel_perc_avg, 0) AS load, 100 - hit_points_avg / 100 AS damage
    FROM regular_laps LEFT JOIN races USING (race_id)
) WHERE COLUMNS(*) IS NOT NULL
