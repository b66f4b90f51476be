-- uses: race_results, result_drivers, telemetry_events, log_drivers
WITH listed AS (
    SELECT race_id, driver_index, min(entry_index) + 1 AS place
    FROM race_results WHERE driver_index IS NOT NULL GROUP BY ALL
), crossed AS (
    SELECT race_id, driver_id AS driver_index, coalesce(max(laps) FILTER (type IN ('Lap', 'Finished')), 0) AS log_laps,
        first(time ORDER BY laps DESC, time DESC) FILTER (type IN ('Lap', 'Finished')) AS ticks
    FROM telemetry_events GROUP BY ALL
), logged AS (
    SELECT *, rank() OVER (PARTITION BY race_id ORDER BY log_laps DESC, ticks NULLS LAST)::INTEGER AS log_position
    FROM crossed
), rosters AS (
    SELECT race_id, driver_id AS driver_index, arg_max(steam_id, line_no) AS logged_id FROM log_drivers GROUP BY ALL
)
SELECT race_id, driver_index, coalesce(listed_id, logged_id) AS steam_id,
    if(race_id IN (SELECT race_id FROM listed), 'result', 'log') AS source,
    if(race_id IN (SELECT race_id FROM listed), place, log_position) AS position,
    log_position, log_laps, ticks / 10000 AS log_time
FROM listed
FULL JOIN logged USING (race_id, driver_index)
LEFT JOIN (SELECT race_id, index AS driver_index, steam_id AS listed_id FROM result_drivers)
    USING (race_id, driver_index)
LEFT JOIN rosters USING (race_id, driver_index)
