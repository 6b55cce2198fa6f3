SELECT column_name, category,
       count(*) FILTER (in_fit) AS train_count,
       count(*) FILTER (in_fit AND label = 1) AS fraud_count,
       fraud_count / nullif(train_count, 0) AS fraud_rate,
       count(*) FILTER (batch > 2) AS scoring_count,
       scoring_count > 0 AND train_count = 0 AS unseen
FROM (UNPIVOT $categories ON COLUMNS(* EXCLUDE (txkey, label, batch, in_fit)) INTO NAME column_name VALUE category)
GROUP BY column_name, category
