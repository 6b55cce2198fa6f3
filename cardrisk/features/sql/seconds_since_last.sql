SELECT txkey, coalesce(gap, -1) AS difference_seconds
FROM card_txns LEFT JOIN $card_gaps USING (txkey)
