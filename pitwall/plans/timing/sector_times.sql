-- uses: timed_passes
WITH sectors AS (
    SELECT race_id, (n - 1)::INTEGER AS sector, first_cp, n = len(sector_to_checkpoint) AS is_last,
        CASE WHEN is_last THEN 0 ELSE sector_to_checkpoint[n + 1] END AS last_cp
    FROM races
    JOIN tracks USING (track_id), unnest(sector_to_checkpoint) WITH ORDINALITY AS t(first_cp, n)
), driven AS (
    SELECT a.race_id, a.driver_index, a.lap, sector, b.cp_ticks - a.cp_ticks AS ticks
    FROM sectors s
    JOIN timed_passes a ON a.race_id = s.race_id AND a.cp = first_cp
    JOIN timed_passes b ON b.race_id = a.race_id AND b.driver_index = a.driver_index
        AND b.lap = a.lap + is_last::INTEGER AND b.cp = last_cp
    WHERE ticks > 0
)
SELECT race_id, driver_index, lap, sector, ticks / 10000 AS sector_time,
    ticks = min(ticks) OVER (PARTITION BY race_id, driver_index, sector) AS is_driver_best,
    ticks = min(ticks) OVER (PARTITION BY race_id, sector) AS is_race_best
FROM driven
