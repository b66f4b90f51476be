-- uses: timed_passes
SELECT p.race_id, p.driver_index, lap, cp, line_no, fuel, tire_wear, tire_compound, hit_points,
    (cp_ticks - event_ticks) / 10000 AS state_age
FROM timed_passes p
LEFT JOIN car_events e ON e.race_id = p.race_id AND e.driver_index = p.driver_index AND event_ticks <= cp_ticks
QUALIFY row_number() OVER (PARTITION BY p.race_id, p.driver_index, lap, cp ORDER BY event_ticks DESC, line_no DESC) = 1
