WITH scores AS (SELECT batch, log.label, score FROM $judged_scores AS log JOIN card_txns USING (txkey)),
candidates AS (
    SELECT later.batch, count(*) OVER whole AS tuning_count, score AS threshold,
           2 * sum(label) OVER down_to / (count(*) OVER down_to + sum(label) OVER whole) AS tuning_f1
    FROM (SELECT DISTINCT batch FROM scores) AS later JOIN scores ON scores.batch < later.batch
    WINDOW whole AS (PARTITION BY later.batch), down_to AS (PARTITION BY later.batch ORDER BY score DESC)
),
tuned AS (
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY batch ORDER BY tuning_f1 DESC, threshold) = 1
)
SELECT batch, tuning_count, threshold, tuning_f1,
       count(*) FILTER (score > threshold AND label = 1) AS tp,
       count(*) FILTER (score > threshold AND label = 0) AS fp,
       count(*) FILTER (score <= threshold AND label = 1) AS fn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM tuned JOIN scores USING (batch)
GROUP BY batch, tuning_count, threshold, tuning_f1
