-- uses: player_results
SELECT a.steam_id AS player_a, b.steam_id AS player_b, count(*) AS meetings,
    count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (b.place < a.place) AS b_ahead,
    min(a.utc_start_time) AS first_met_at, max(a.utc_start_time) AS last_met_at
FROM player_results a
JOIN player_results b ON b.race_id = a.race_id AND a.steam_id < b.steam_id
GROUP BY ALL
