-- Every transaction with its 29 features.
SELECT txn.* REPLACE (clock.loctm AS loctm, CASE WHEN isfinite(conam) THEN conam END AS conam),
       card_transaction_count, customer_total_transactions, card_transaction_ratio_before_30,
       card_transaction_ratio_after_30, ratio_change, previous_transaction_date, days_since_last_transaction,
       total_transactions, first_use_date, last_use_date, days_active, average_use_frequency, mad_conam,
       conam_diff_from_mad, difference_seconds, avg_interval, std_interval, median_conam_per_mcc,
       conam_diff_mcc, mcc_count_per_cano, mcc_freq_ratio, median_conam_per_mchno, conam_diff_mchno,
       mchno_count_per_cano, mchno_freq_ratio, city_score, country_score, hour, loctm_seconds
FROM card_txns AS txn
JOIN $card_share_features USING (txkey)
JOIN $usage_cycle_features USING (txkey)
JOIN $amount_spread_features USING (txkey)
JOIN $seconds_since_last USING (txkey)
JOIN $category_features USING (txkey)
JOIN $merchant_features USING (txkey)
JOIN $place_scores USING (txkey)
JOIN $clock_features AS clock USING (txkey)
LEFT JOIN $card_interval_stats USING (cano)
