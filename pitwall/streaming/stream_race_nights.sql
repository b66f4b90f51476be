WITH marked AS (
    SELECT *, epoch_us(utc_start_time) - lag(epoch_us(utc_start_time))
        OVER (PARTITION BY host ORDER BY utc_start_time, race_id) > 3600000000 AS after_a_break
    FROM races
    WHERE host IS NOT NULL
)
SELECT host, min(utc_start_time) AS first_start, max(utc_start_time) AS last_start, count(*) AS race_count,
    count(DISTINCT track_id) AS track_count, sum(coalesce(max_laps, 0))::BIGINT AS planned_laps
FROM (SELECT *, count(*) FILTER (after_a_break) OVER (PARTITION BY host ORDER BY utc_start_time) AS night FROM marked)
GROUP BY host, night
