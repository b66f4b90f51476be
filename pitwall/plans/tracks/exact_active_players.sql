-- The true numbers that approx_active_players estimates.
WITH visited AS (
    SELECT track_id, steam_id, make_timestamp(epoch_us(utc_start_time) + coalesce(start_ticks, 0) * 100)::DATE AS day
    FROM race_entrants
    JOIN races USING (race_id)
    WHERE steam_id IS NOT NULL
)
SELECT track_id, day AS visit_day, count(*) AS visits, count(DISTINCT steam_id) AS players,
    (SELECT count(DISTINCT steam_id) FROM visited w
        WHERE w.track_id = v.track_id AND w.day BETWEEN v.day - 27 AND v.day) AS players_28d
FROM visited v
GROUP BY track_id, day
