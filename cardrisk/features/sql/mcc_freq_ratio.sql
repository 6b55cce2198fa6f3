SELECT txkey, mcc_freq_ratio FROM $category_features
