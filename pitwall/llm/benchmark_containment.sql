WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), split AS (
    -- In scripts without spaces, every character is a word.
    SELECT side, id, hash(text) AS version, regexp_extract_all(regexp_replace(replace(lower(text), 'ß', 'ss'),
        '[\x{e00}-\x{109f}\x{1780}-\x{17ff}\x{3005}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{ff66}-\x{ff9f}'
        || '\x{20000}-\x{3ffff}]', ' \0 ', 'g'), '[\p{L}\p{N}_]+') AS words
    FROM texts
), shingled AS (
    SELECT DISTINCT side, id, version,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS shingle
    FROM split, (SELECT DISTINCT least(len(words), 5) AS n FROM split WHERE side = 'item' AND len(words) > 0)
    WHERE side = 'document' OR n = least(len(words), 5)
), wanted AS (
    SELECT id AS item_id, version, shingle, count(*) OVER (PARTITION BY id, version) AS size
    FROM shingled WHERE side = 'item'
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingled JOIN wanted USING (shingle) WHERE side = 'document'
    GROUP BY id, item_id, wanted.version, size HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
    coalesce(array_to_string(list_sort(list_distinct(list(item_id))), ','), '') AS items,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
