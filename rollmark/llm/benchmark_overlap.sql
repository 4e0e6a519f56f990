-- Each document's overlap with the benchmark, by trying every window at every word.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
placed AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT DISTINCT id::VARCHAR AS item, run FROM runs WHERE is_item AND place <= greatest(n - 9, 1)),
tried AS (
    SELECT id, place, run[:width] AS run FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item
),
hits AS (SELECT id, item, unnest(range(place, place + len(run))) AS place FROM tried JOIN windows USING (run)),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
