WITH passes AS (
    SELECT *, count(*) - 1 AS repeats FROM checkpoint_times GROUP BY ALL
), drives AS (
    SELECT race_id, driver_index, len(range(1, max(lap) + 1)) - count(DISTINCT lap) FILTER (lap >= 1) AS missing
    FROM passes
    GROUP BY ALL
)
SELECT p.race_id, count(*) AS passes, sum(repeats)::BIGINT AS repeats, count(*) - count(cp_ticks) AS null_times,
    count(DISTINCT p.driver_index) AS drivers,
    count(DISTINCT p.driver_index) - count(DISTINCT e.driver_index) AS unknown_drivers,
    (SELECT sum(missing) FROM drives d WHERE d.race_id = p.race_id)::BIGINT AS missing_laps,
    count(r.race_id) > 0 AS has_header,
    CASE WHEN has_header THEN count(*) FILTER (sent_at > utc_start_time + to_microseconds(cp_ticks * 100 + 600000000))
        END AS late_passes
FROM passes p
LEFT JOIN races r ON r.race_id = p.race_id
LEFT JOIN race_entrants e ON e.race_id = p.race_id AND e.driver_index = p.driver_index
GROUP BY p.race_id
