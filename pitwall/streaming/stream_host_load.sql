WITH happened AS (
    SELECT DISTINCT e.*, host, epoch_us(utc_start_time) + event_ticks * 100 AS micros
    FROM car_events e
    JOIN races USING (race_id)
    WHERE host IS NOT NULL
)
SELECT host, to_timestamp((micros // 300000000 - back) * 300) AS window_start, count(*) AS event_count,
    count(DISTINCT (race_id, driver_index)) AS cars, count(*) FILTER (event_type = 'PitIn') AS pit_entries,
    count(*) FILTER (epoch_us(sent_at) - micros > 60000000) AS late_events
FROM (SELECT *, unnest([0, 1]) AS back FROM happened)
GROUP BY ALL
