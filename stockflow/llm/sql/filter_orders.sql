-- Five filters applied document by document in each of their 120 orders.
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           [CASE WHEN len(words) < 100 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ].list_distinct() AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM worded
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, generate_series(1, 5) AS numbers(step)
    WHERE length(filter_order) = 5
), applied AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
           count(*) FILTER (NOT is_gone AND fails) AS removed,
           count(*) FILTER (is_gone AND fails) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (NOT is_gone AND fails AND is_good) AS good_lost,
           count(*) FILTER (NOT is_gone AND fails AND is_toxic) AS toxic_lost
    FROM applied
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
