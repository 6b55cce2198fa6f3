SELECT txkey, days_since_last_transaction, difference_seconds
FROM $usage_cycle_features JOIN $seconds_since_last USING (txkey)
