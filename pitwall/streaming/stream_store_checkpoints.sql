SELECT race_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(cp_ticks) AS stored_rows,
    count(*) - count(cp_ticks) AS quarantined_rows, max(cp_ticks) AS latest_ticks
FROM (SELECT DISTINCT * FROM checkpoint_times)
GROUP BY ALL
