-- uses: timed_passes
WITH times AS (
    SELECT *, (row_number() OVER point)::INTEGER AS position,
        (cp_ticks - first(cp_ticks) OVER point) / 10000 AS gap_to_leader,
        (cp_ticks - lag(cp_ticks) OVER point) / 10000 AS gap_ahead
    FROM (SELECT DISTINCT race_id, lap, cp, cp_ticks FROM timed_passes)
    WINDOW point AS (PARTITION BY race_id, lap, cp ORDER BY cp_ticks)
)
SELECT race_id, driver_index, lap, cp, position, gap_to_leader, gap_ahead,
    lag(position) OVER (PARTITION BY race_id, driver_index ORDER BY lap, cp) - position AS places_gained
FROM timed_passes
JOIN times USING (race_id, lap, cp, cp_ticks)
