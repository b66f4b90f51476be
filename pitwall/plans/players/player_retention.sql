WITH players AS (
    SELECT steam_id, list(DISTINCT date_trunc('week',
        make_timestamp(epoch_us(utc_start_time) + 100 * coalesce(start_ticks, 0)))::DATE) AS weeks
    FROM race_entrants JOIN races USING (race_id) WHERE steam_id IS NOT NULL GROUP BY steam_id
), spans AS (
    SELECT weeks, list_min(weeks) AS cohort_week, max(list_max(weeks)) OVER () AS last_week FROM players
), followed AS (
    SELECT weeks, cohort_week, n::INTEGER AS week_no, cohort_week + 7 * week_no AS monday
    FROM spans, unnest(range((last_week - cohort_week) // 7 + 1)) AS every(n)
)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(*) FILTER (list_contains(weeks, monday)) AS active_players,
    active_players / cohort_size AS retention,
    count(*) FILTER (week_no > 0 AND list_contains(weeks, monday) AND NOT list_contains(weeks, monday - 7)) AS returned_players,
    count(*) FILTER (list_max(weeks) < monday) AS lost_players
FROM followed GROUP BY cohort_week, week_no
