-- Every window of every benchmark item, looked up at every word of every document.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + size)) AS word
          FROM runs JOIN windows USING (size, passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
