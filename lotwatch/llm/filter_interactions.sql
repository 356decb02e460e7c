WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           list_filter([
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' END,
               CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS sequence, CAST(step AS INTEGER) AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), outcomes AS (
    SELECT *, sequence[step] AS letter, list_contains(failed, sequence[step]) AS fails,
           list_has_any(failed, sequence[1:step - 1]) AS is_gone
    FROM judged, steps
), counts AS (
    SELECT part, array_to_string(sequence, '') AS filter_order, step, letter,
           count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
           count(*) FILTER (NOT is_gone AND fails) AS removed,
           count(*) FILTER (is_gone AND fails) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (NOT is_gone AND fails AND is_good) AS good_lost,
           count(*) FILTER (NOT is_gone AND fails AND is_toxic) AS toxic_lost
    FROM outcomes
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counts
