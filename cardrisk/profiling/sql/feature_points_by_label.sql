SELECT chid, cano, label, ratio_change, count(*) AS row_count, ratio_change BETWEEN -10 AND 80 AS in_view
FROM card_txns JOIN $card_share_features USING (txkey)
WHERE label IN (0, 1) AND ratio_change IS NOT NULL
GROUP BY chid, cano, label, ratio_change
