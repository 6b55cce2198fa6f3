SELECT txkey, mchno_freq_ratio FROM $merchant_features
