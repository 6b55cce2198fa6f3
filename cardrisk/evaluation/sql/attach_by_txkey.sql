SELECT txn.* EXCLUDE (clock_ok, hour, day_second, second), score
FROM $history AS txn LEFT JOIN $usable_scores USING (txkey)
