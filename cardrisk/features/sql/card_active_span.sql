SELECT DISTINCT cano, first_use_date, last_use_date, days_active
FROM card_txns JOIN $usage_cycle_features USING (txkey)
WHERE cano IS NOT NULL
