-- uses: current_logs
WITH split AS (
    SELECT race_id, regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM current_logs
), lines AS (
    SELECT race_id, generate_subscripts(parts, 1)::INTEGER AS line_no,
        regexp_replace(unnest(parts), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
    FROM split
), placed AS (
    SELECT *, CASE WHEN bool_or(line LIKE 'Events%') OVER above THEN 'events' ELSE coalesce(last_value(
        CASE WHEN line LIKE 'PlayerCount%' THEN 'players' WHEN line LIKE 'TireCompoundCount%' THEN 'tires' END
        IGNORE NULLS) OVER above, 'none') END AS section
    FROM lines
    WINDOW above AS (PARTITION BY race_id ORDER BY line_no)
)
SELECT *, CASE WHEN line LIKE 'Events%' THEN 'header'
    WHEN section <> 'events' AND (line LIKE 'PlayerCount%' OR line LIKE 'TireCompoundCount%') THEN 'header'
    WHEN section <> 'events' AND line LIKE 'MaxFuel%' THEN 'max_fuel'
    WHEN line = '' THEN 'blank' WHEN line LIKE '#%' THEN 'comment' ELSE 'data' END AS kind
FROM placed
