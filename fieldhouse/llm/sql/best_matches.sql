-- The ten documents with the highest integer BM25 score for each benchmark item.
WITH texts AS (
    SELECT false AS is_query, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_query, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_query GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS filled, sum(tf) AS length FROM postings
), scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * filled + 2) / (2 * df + 1))) AS bigint)
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * filled // length)))
    ) AS bigint) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_query)
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS int) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
