-- uses: result_drivers, log_drivers
SELECT race_id, driver_index, r.steam_id AS result_steam_id, l.steam_id AS log_steam_id,
    CASE WHEN l.driver_index IS NULL THEN 'result_only' WHEN r.driver_index IS NULL THEN 'log_only'
        WHEN r.steam_id = l.steam_id THEN 'match' ELSE 'other_account' END AS status
FROM (SELECT race_id, "index" AS driver_index, steam_id FROM result_drivers) r
FULL JOIN (SELECT race_id, driver_id AS driver_index, arg_max(steam_id, line_no) AS steam_id
    FROM log_drivers GROUP BY ALL) l
    USING (race_id, driver_index)
WHERE race_id IN (SELECT race_id FROM current_documents INTERSECT SELECT race_id FROM current_logs)
