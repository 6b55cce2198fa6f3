SELECT chid, cano, count(*) AS card_transaction_count
FROM card_txns
WHERE chid IS NOT NULL AND cano IS NOT NULL
GROUP BY chid, cano
