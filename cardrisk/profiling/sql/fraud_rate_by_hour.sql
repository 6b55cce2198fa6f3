SELECT coalesce(hour, -1) AS hour, count(*) AS txn_count, sum(label)::BIGINT AS fraud_count, avg(label) AS fraud_rate
FROM $history
WHERE label IN (0, 1)
GROUP BY 1
