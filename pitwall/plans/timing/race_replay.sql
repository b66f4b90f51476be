-- uses: timed_passes
WITH passings AS (
    SELECT race_id, driver_index, lap, cp, cp_ticks, lap - 1 + cp / len(checkpoint_to_sector) AS laps,
        lead(cp_ticks) OVER drive AS next_ticks, lead(laps) OVER drive AS next_laps,
        max(cp_ticks) OVER (PARTITION BY race_id) AS last_ticks
    FROM timed_passes JOIN races USING (race_id) JOIN tracks USING (track_id)
    WHERE NOT hotlapping AND len(checkpoint_to_sector) > 0
    WINDOW drive AS (PARTITION BY race_id, driver_index ORDER BY cp_ticks, lap, cp)
)
SELECT race_id, driver_index, race_second, lap, cp,
    laps + coalesce((next_laps - laps) * (race_second * 10000 - cp_ticks) / (next_ticks - cp_ticks), 0) AS distance,
    next_ticks IS NOT NULL AS running,
    dense_rank() OVER (PARTITION BY race_id, race_second ORDER BY lap DESC, cp DESC, cp_ticks)::INTEGER AS position
FROM passings, unnest(range(ceil(cp_ticks / 10000)::BIGINT,
    coalesce(ceil(next_ticks / 10000), ceil(last_ticks / 10000) + 1)::BIGINT)) AS every(race_second)
