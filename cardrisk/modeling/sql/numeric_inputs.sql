-- Each transaction's numeric inputs as doubles.
SELECT txkey, label, batch, COLUMNS(* EXCLUDE (txkey, label, batch))::DOUBLE
FROM (
    SELECT txkey, label, batch, locdt, loctm, conam, card_transaction_count, customer_total_transactions,
           card_transaction_ratio_before_30, card_transaction_ratio_after_30, ratio_change,
           previous_transaction_date, days_since_last_transaction, total_transactions, average_use_frequency,
           mad_conam, conam_diff_from_mad, difference_seconds, avg_interval, std_interval,
           median_conam_per_mcc, conam_diff_mcc, mcc_count_per_cano, mcc_freq_ratio, median_conam_per_mchno,
           conam_diff_mchno, mchno_count_per_cano, mchno_freq_ratio, city_score, country_score, loctm_seconds
    FROM $featured_history
)
