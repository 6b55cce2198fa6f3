SELECT txkey, score, flagged::INTEGER AS pred FROM $usable_scores
