SELECT txkey, mcc_count_per_cano FROM $category_features
