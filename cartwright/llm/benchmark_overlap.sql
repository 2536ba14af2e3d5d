WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
tokens AS (
    SELECT row_no, is_item, id, len(words) AS n_words,
           generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM tokens
),
windows AS (SELECT id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 13)),
starts AS (
    SELECT row_no, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width
    FROM ahead WHERE NOT is_item
),
hits AS (
    SELECT s.row_no, w.id::VARCHAR AS item, unnest(range(s.place, s.place + len(w.run))) AS place
    FROM starts s JOIN windows w ON s.run[1:s.width] = w.run
),
totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
