SELECT txkey, seq, flagged::INTEGER AS pred FROM $dedupe_keys LEFT JOIN $usable_scores USING (txkey)
