-- uses: player_results
SELECT *, (rank() OVER championship)::INTEGER AS standing, max(points) OVER championship - points AS points_behind
FROM (
    SELECT host, date_trunc('month', make_timestamp(epoch_us(utc_start_time)))::DATE AS month, steam_id,
        count(*) AS starts, count(*) FILTER (place = 1) AS wins,
        sum((SELECT count(*)
            FROM ranking_entries e WHERE e.race_id = r.race_id AND e.entry_index > r.entry_index))::BIGINT
            AS points
    FROM player_results r
    WHERE host IS NOT NULL AND finished_state = 'Finished'
    GROUP BY 1, 2, 3
)
WINDOW championship AS (PARTITION BY host, month ORDER BY points DESC, wins DESC)
