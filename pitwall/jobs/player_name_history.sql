WITH seen AS (
    SELECT steam_id, driver_name, clan, flag,
        utc_start_time + to_microseconds(coalesce(start_ticks, 0) * 100) AS seen_at,
        row_number() OVER (PARTITION BY steam_id ORDER BY seen_at, race_id, driver_index) AS n
    FROM race_entrants
    JOIN races USING (race_id)
    WHERE steam_id IS NOT NULL AND local_index = 0
), runs AS (
    SELECT steam_id, driver_name, clan, flag, run, min(n) AS first_n, min(seen_at) AS valid_from, count(*) AS sightings
    FROM (SELECT *, n - row_number() OVER (PARTITION BY steam_id, driver_name, clan, flag ORDER BY n) AS run FROM seen)
    GROUP BY ALL
)
SELECT steam_id, (row_number() OVER own)::INTEGER AS version_no, driver_name, clan, flag, valid_from,
    lead(valid_from) OVER own AS valid_to, sightings
FROM runs
WINDOW own AS (PARTITION BY steam_id ORDER BY first_n)
