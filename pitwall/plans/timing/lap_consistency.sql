-- uses: timed_laps
SELECT race_id, driver_index, count(*) AS lap_count, count(*) FILTER (c_flag = 0) AS clean_laps,
    min(ticks) / 10000 AS best_lap, median(ticks) / 10000 AS median_lap, stddev_samp(ticks) / 10000 AS lap_stddev,
    min(three) / 3 / 10000 AS best_three
FROM (
    SELECT *, CASE WHEN lag(lap, 2) OVER own = lap - 2
        THEN ticks + lag(ticks) OVER own + lag(ticks, 2) OVER own END AS three
    FROM timed_laps
    WINDOW own AS (PARTITION BY race_id, driver_index ORDER BY lap)
)
GROUP BY ALL
