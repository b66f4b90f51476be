WITH passes AS (
    SELECT DISTINCT race_id, driver_index, track_id, len(checkpoint_to_sector) AS n, (lap - 1) * n + cp AS step, cp_ticks
    FROM checkpoint_times JOIN races USING (race_id) JOIN tracks USING (track_id)
    WHERE lap >= 1 AND cp >= 0 AND cp < len(checkpoint_to_sector)
), weights AS (
    SELECT a.track_id, a.step % a.n AS cp, avg(b.cp_ticks - a.cp_ticks) AS weight
    FROM passes a JOIN passes b USING (race_id, driver_index)
    WHERE b.step = a.step + 1 AND b.cp_ticks > a.cp_ticks GROUP BY ALL
), crossings AS (
    SELECT race_id, driver_index, laps + 1 AS lap, 0 AS cp, max(event_ticks) AS event_ticks
    FROM car_events WHERE event_type IN ('Lap', 'Finished') GROUP BY ALL
), steps AS (
    SELECT *, (step // n + 1)::INTEGER AS lap, (step % n)::INTEGER AS cp
    FROM (SELECT race_id, driver_index, track_id, n, max(step) AS furthest FROM passes GROUP BY ALL),
        unnest(range(furthest + 1)) AS every(step)
), points AS (
    SELECT *, coalesce(cp_ticks, event_ticks) AS ticks,
        max(CASE WHEN ticks IS NOT NULL THEN [step, ticks] END) OVER (drive ORDER BY step) AS since,
        min(CASE WHEN ticks IS NOT NULL THEN [step, ticks] END) OVER (drive ORDER BY step DESC) AS until
    FROM steps LEFT JOIN passes USING (race_id, driver_index, track_id, n, step)
        LEFT JOIN crossings USING (race_id, driver_index, lap, cp) LEFT JOIN weights USING (track_id, cp)
    WINDOW drive AS (PARTITION BY race_id, driver_index)
), shared AS (
    SELECT *, CASE WHEN bool_or(weight IS NULL) OVER gap THEN (step - since[1]) / (until[1] - since[1])
        ELSE (sum(weight) OVER (gap ORDER BY step) - weight) / sum(weight) OVER gap END AS share
    FROM points WINDOW gap AS (PARTITION BY race_id, driver_index, since)
)
SELECT race_id, driver_index, lap, cp, coalesce(ticks, since[2] + (until[2] - since[2]) * share) / 10000 AS cp_time,
    CASE WHEN cp_ticks IS NOT NULL THEN 'feed' WHEN event_ticks IS NOT NULL THEN 'event'
        WHEN cp_time IS NOT NULL THEN 'estimated' ELSE 'unknown' END AS source
FROM shared
