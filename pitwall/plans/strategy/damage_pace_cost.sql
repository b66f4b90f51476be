-- uses: regular_laps
SELECT (floor(hit_points_start / 1000) * 10)::INTEGER AS health_band, count(*) AS lap_count,
    avg(lap_time / baseline) AS relative_time, count(*) FILTER (hit_points_end < hit_points_start) AS hit_again
FROM regular_laps
JOIN (SELECT race_id, driver_index, avg(lap_time) AS baseline
    FROM regular_laps WHERE hit_points_start >= 10000 GROUP BY ALL)
    USING (race_id, driver_index)
WHERE hit_points_start IS NOT NULL
GROUP BY ALL
