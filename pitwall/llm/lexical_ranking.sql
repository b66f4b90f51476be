WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT side, id, row_no, term, count(*) AS tf
    FROM (
        SELECT side, id, row_no, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT *, row_number() OVER () AS row_no FROM texts)
    ) GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, row_no AS document, term, tf, sum(tf) OVER (PARTITION BY row_no) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE side = 'document'
), totals AS (
    SELECT count(DISTINCT document) AS n_documents, sum(tf) AS n_terms FROM postings
), gains AS (
    SELECT doc_id, document, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))) AS gain
    FROM postings, totals
), scores AS (
    SELECT id AS item_id, row_no AS item, doc_id, sum(tf * gain)::BIGINT AS score
    FROM terms JOIN gains USING (term) WHERE side = 'item' GROUP BY id, row_no, doc_id, document
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
