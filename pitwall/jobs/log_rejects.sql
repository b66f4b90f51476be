-- uses: log_tokens
SELECT race_id, line_no, section,
    CASE WHEN kind = 'max_fuel'
        THEN CASE WHEN len(tokens) < 2 THEN 'short' WHEN numbers[2] IS NULL THEN 'bad_number' END
        WHEN len(tokens) < CASE WHEN section = 'events' THEN 8 ELSE 4 END THEN 'short'
        WHEN section = 'events' THEN CASE
            WHEN list_count([longs[1], ints[3], ints[4], numbers[5], numbers[6], ints[7], ints[8]]) < 7
                THEN 'bad_number' END
        WHEN ints[1] IS NULL OR section = 'tires' AND (numbers[3] IS NULL OR numbers[4] IS NULL) THEN 'bad_number'
        WHEN section = 'players' AND len(tokens) = 4 AND tokens[4] LIKE '[%' THEN 'tag_only' END AS reason,
    line AS raw
FROM log_tokens
WHERE (kind = 'max_fuel' OR kind = 'data' AND section <> 'none') AND reason IS NOT NULL
