WITH scores AS $judged_scores,
scoped AS (
    SELECT 'all' AS scope, label, score FROM scores
    UNION ALL
    SELECT batch::VARCHAR, scores.label, score FROM scores JOIN card_txns USING (txkey)
),
ranked AS (
    SELECT scope, label,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY scope ORDER BY score DESC) AS fraud_share
    FROM scoped
    WINDOW up_to AS (PARTITION BY scope ORDER BY score)
)
SELECT scope, count(*) AS row_count, sum(label)::BIGINT AS fraud_count,
       (avg(mid_rank) FILTER (label = 1) - (fraud_count + 1) / 2) / nullif(row_count - fraud_count, 0) AS roc_auc,
       avg(fraud_share) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY scope
