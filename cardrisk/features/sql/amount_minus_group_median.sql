SELECT txkey, conam_diff_mcc, conam_diff_mchno FROM $category_features JOIN $merchant_features USING (txkey)
