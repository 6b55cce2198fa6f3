SELECT DISTINCT cano, total_transactions
FROM card_txns JOIN $usage_cycle_features USING (txkey)
WHERE cano IS NOT NULL
