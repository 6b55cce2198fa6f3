SELECT txkey, mchno_count_per_cano FROM $merchant_features
