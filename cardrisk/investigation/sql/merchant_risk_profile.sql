SELECT mchno, count(*) AS txn_count, count(DISTINCT cano) AS card_count,
       first(mcc ORDER BY category_rows DESC, mcc) FILTER (mcc IS NOT NULL) AS main_mcc,
       median(conam) AS median_amount,
       avg((hour < 6)::INTEGER) AS night_share,
       count(*) FILTER (label IN (0, 1)) AS labelled_count,
       count(*) FILTER (label = 1) AS fraud_count,
       fraud_count / nullif(labelled_count, 0) AS fraud_rate,
       coalesce(sum(conam) FILTER (label = 1), 0) AS fraud_amount
FROM (SELECT *, count(*) OVER (PARTITION BY mchno, mcc) AS category_rows FROM $history)
WHERE mchno IS NOT NULL
GROUP BY mchno
