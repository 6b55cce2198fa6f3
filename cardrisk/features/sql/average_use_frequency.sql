SELECT DISTINCT cano, average_use_frequency
FROM card_txns JOIN $usage_cycle_features USING (txkey)
WHERE cano IS NOT NULL
