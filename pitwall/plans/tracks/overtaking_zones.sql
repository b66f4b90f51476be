-- uses: overtakes
SELECT track_id, cp, cars, coalesce(made, 0) AS overtakes, 100 * coalesce(made, 0) / cars AS per_100_cars,
    coalesce(made, 0) / sum(made) OVER (PARTITION BY track_id) AS overtake_share
FROM (
    SELECT track_id, cp, count(*) AS cars FROM timed_passes JOIN races USING (race_id) WHERE NOT hotlapping GROUP BY ALL
)
LEFT JOIN (
    SELECT track_id, cp, count(*) AS made FROM overtakes JOIN races USING (race_id) WHERE NOT during_stop GROUP BY ALL
) USING (track_id, cp)
