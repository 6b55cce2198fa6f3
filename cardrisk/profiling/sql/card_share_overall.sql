SELECT chid, cano,
       count(*) AS card_transaction_count,
       sum(count(*)) OVER (PARTITION BY chid)::BIGINT AS customer_total_transactions,
       card_transaction_count / customer_total_transactions AS share
FROM card_txns
GROUP BY chid, cano
QUALIFY chid IS NOT NULL AND cano IS NOT NULL
