WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        if(len(words) < 50, 'A', '')
        || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
        || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
        || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
        || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, filter_order[:step - 1], '') != failed AS went_earlier
    FROM (SELECT *, count(*) AS size FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
        sum(if(NOT fails AND NOT went_earlier, size, 0))::BIGINT AS kept,
        sum(if(fails AND NOT went_earlier, size, 0))::BIGINT AS removed,
        sum(if(fails AND went_earlier, size, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], size, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT went_earlier AND is_good, size, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT went_earlier AND is_toxic, size, 0))::BIGINT AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
