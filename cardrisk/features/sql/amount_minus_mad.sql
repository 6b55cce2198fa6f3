SELECT txkey, conam, conam_diff_from_mad FROM $history JOIN $amount_spread_features USING (txkey)
