-- uses: player_results
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY steam_id ORDER BY utc_start_time DESC, race_id DESC) AS age
    FROM player_results
), streaks AS (
    SELECT *, age - coalesce(max(age) FILTER (place <> 1) OVER (PARTITION BY steam_id ORDER BY age), 0) AS streak
    FROM numbered
)
SELECT steam_id, count(*) AS starts, count(*) FILTER (place = 1) AS wins, count(*) FILTER (place <= 3) AS podiums,
    count(*) FILTER (start_position = 1) AS poles, avg(place) AS mean_place, count(DISTINCT track_id) AS track_count,
    min(utc_start_time) AS first_race_at, max(utc_start_time) AS last_race_at, max(streak) AS longest_win_streak,
    avg(place) FILTER (age <= 5) AS recent_form
FROM streaks
GROUP BY ALL
