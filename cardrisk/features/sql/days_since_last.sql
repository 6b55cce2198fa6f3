SELECT txkey, previous_transaction_date, days_since_last_transaction FROM $usage_cycle_features
