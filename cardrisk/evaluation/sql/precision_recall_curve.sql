SELECT DISTINCT dense_rank() OVER down_to AS point, score AS threshold,
       sum(label) OVER down_to::BIGINT AS tp,
       sum(1 - label) OVER down_to::BIGINT AS fp,
       tp / (tp + fp) AS precision,
       coalesce(tp / nullif(sum(label) OVER (), 0), 0) AS recall,
       2 * tp / (tp + fp + sum(label) OVER ()) AS f1
FROM $judged_scores
WINDOW down_to AS (ORDER BY score DESC)
UNION ALL
SELECT 0, NULL, 0, 0, 1, 0, 0
