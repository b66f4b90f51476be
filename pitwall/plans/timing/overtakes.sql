-- uses: timed_passes
WITH compared AS (
    SELECT a.race_id, a.driver_index AS passer, b.driver_index AS passed, a.lap, a.cp, b.cp_ticks AS passed_ticks,
        b.cp_ticks - a.cp_ticks AS lead_now, lag(b.cp_ticks - a.cp_ticks) OVER pair AS lead_before,
        lag(b.cp_ticks) OVER pair AS passed_before
    FROM timed_passes a
    JOIN timed_passes b ON b.race_id = a.race_id AND b.lap = a.lap AND b.cp = a.cp AND b.cp_ticks <> a.cp_ticks
    WHERE a.race_id IN (SELECT race_id FROM races WHERE NOT hotlapping)
    WINDOW pair AS (PARTITION BY a.race_id, a.driver_index, b.driver_index ORDER BY a.lap, a.cp)
)
SELECT race_id, passer, passed, lap, cp, lead_now / 10000 AS margin,
    EXISTS (SELECT 1 FROM car_events e WHERE e.race_id = c.race_id AND e.driver_index = passed AND event_type = 'PitIn'
        AND event_ticks > passed_before AND event_ticks <= passed_ticks) AS during_stop
FROM compared c
WHERE lead_now > 0 AND lead_before < 0
