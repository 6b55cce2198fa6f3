WITH card_txns AS (SELECT *, file_id AS batch, line_no AS seq FROM $ingest_batch_files WHERE status = 'ok')
SELECT txkey, file_id, line_no, label,
       file_id IN (
           SELECT file_id FROM csv_lines
           WHERE line_no = 1 AND regexp_matches(line_text || ',', '^(?:(?:"(?:[^"]|"")*"|[^",]*),)*(?:label|"label"),')
       ) AS in_training,
       card_transaction_count, customer_total_transactions, card_transaction_ratio_before_30,
       card_transaction_ratio_after_30, ratio_change, previous_transaction_date, days_since_last_transaction,
       total_transactions, first_use_date, last_use_date, days_active, average_use_frequency, mad_conam,
       conam_diff_from_mad, difference_seconds, avg_interval, std_interval, median_conam_per_mcc,
       conam_diff_mcc, mcc_count_per_cano, mcc_freq_ratio, median_conam_per_mchno, conam_diff_mchno,
       mchno_count_per_cano, mchno_freq_ratio, city_score, country_score, hour, loctm_seconds
FROM $featured_history
