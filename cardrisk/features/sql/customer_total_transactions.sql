SELECT chid, count(*) AS customer_total_transactions FROM card_txns WHERE chid IS NOT NULL GROUP BY chid
