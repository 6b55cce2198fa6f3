SELECT label, count(*) AS row_count, count(conam_diff_from_mad) AS value_count, avg(conam_diff_from_mad) AS mean_value
FROM card_txns JOIN $amount_spread_features USING (txkey)
WHERE label IN (0, 1)
GROUP BY label
