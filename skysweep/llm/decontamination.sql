WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
numbered AS (
    SELECT entry, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM numbered),
windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND place <= greatest(n_words - 12, 1)),
widths AS (SELECT DISTINCT len(run) AS width FROM windows),
runs AS (SELECT id, place, run[:width] AS run FROM ahead, widths WHERE NOT is_item),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM runs JOIN windows USING (run)),
totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
