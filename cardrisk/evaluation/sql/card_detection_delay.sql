WITH frauds AS (
    SELECT cano, txkey, second, conam, flagged,
           count(*) FILTER (flagged) OVER (PARTITION BY cano ORDER BY second, batch, seq, txkey) AS alerts
    FROM $history AS txn JOIN $usable_scores USING (txkey)
    WHERE txn.label = 1 AND cano IS NOT NULL AND second IS NOT NULL
)
SELECT cano, count(*) AS fraud_count,
       min(txkey) FILTER (flagged AND alerts = 1) AS alert_txkey,
       min(second) FILTER (flagged) - min(second) AS delay_seconds,
       count(*) FILTER (alerts = 0) AS missed_count,
       coalesce(sum(conam) FILTER (alerts = 0), 0) AS missed_amount,
       coalesce(sum(conam) FILTER (alerts > 0), 0) AS stopped_amount
FROM frauds
GROUP BY cano
