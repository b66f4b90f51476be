-- uses: sector_times
WITH bests AS (
    SELECT track_id, steam_id, sector, (min(sector_time) * 10000)::BIGINT AS own,
        min(own) OVER (PARTITION BY track_id, sector) AS overall
    FROM sector_times
    JOIN races USING (race_id)
    JOIN race_entrants USING (race_id, driver_index)
    WHERE steam_id IS NOT NULL
    GROUP BY track_id, steam_id, sector
)
SELECT track_id, steam_id, sum(own) / 10000 AS ideal_lap, sum(overall) / 10000 AS track_ideal_lap,
    first(sector ORDER BY own - overall DESC, sector) AS weakest_sector, max(own - overall) / 10000 AS weakest_loss
FROM bests
JOIN tracks USING (track_id)
GROUP BY ALL
HAVING count(*) = max(len(sector_to_checkpoint))
