-- uses: finishers_and_retirements
SELECT track_id, last_checkpoint,
    (SELECT max(begun) FROM tracks t, unnest(checkpoint_to_sector) WITH ORDINALITY AS s(begun, n)
        WHERE t.track_id = spots.track_id AND begun >= 0 AND n - 1 <= last_checkpoint) AS sector,
    retirements, first_lap_retirements, retirements / sum(retirements) OVER (PARTITION BY track_id) AS retirement_share
FROM (
    SELECT track_id, last_checkpoint, count(*) AS retirements,
        count(*) FILTER (laps_completed = 0) AS first_lap_retirements
    FROM finishers_and_retirements
    WHERE retired AND last_checkpoint IS NOT NULL
    GROUP BY ALL
) spots
