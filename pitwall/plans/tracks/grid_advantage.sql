SELECT track_id, start_position, count(*) AS starts, count(*) FILTER (place = 1) AS wins,
    count(*) FILTER (place <= 3) AS podiums, wins / starts AS win_rate, avg(place) AS mean_place,
    count(*) FILTER (place <= start_position) AS held_or_gained
FROM (SELECT *, entry_index + 1 AS place FROM ranking_entries)
JOIN race_entrants USING (race_id, driver_index)
JOIN races USING (race_id)
WHERE start_position IS NOT NULL AND NOT hotlapping AND finished_state = 'Finished'
GROUP BY track_id, start_position
