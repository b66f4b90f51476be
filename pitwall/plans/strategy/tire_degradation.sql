-- uses: regular_laps
WITH points AS (
    SELECT race_id, tire_compound_start AS tire_compound, 100 - tire_perc_avg AS x,
        lap_time / avg(lap_time) OVER drive AS y
    FROM regular_laps
    WINDOW drive AS (PARTITION BY race_id, driver_index)
    QUALIFY count(*) OVER drive > 1
)
SELECT track_id, lower(compound_name) AS compound, count(*) AS lap_count, avg(x) AS mean_wear,
    regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM points
JOIN race_compounds USING (race_id, tire_compound)
JOIN races USING (race_id)
WHERE x IS NOT NULL AND compound_name IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND max(x) - min(x) > 1
