WITH runs AS (
    SELECT *, count(*) FILTER (gap >= 600) OVER (PARTITION BY cano ORDER BY second) AS run FROM $card_gaps
)
SELECT cano, min(second) AS start_second, max(second) AS end_second, count(*) AS txn_count,
       count(DISTINCT mchno) AS merchant_count, count(*) FILTER (label = 1) AS fraud_count,
       coalesce(sum(conam), 0) AS total_amount
FROM runs
GROUP BY cano, run
HAVING count(*) >= 3
