SELECT DISTINCT chid, cano, ratio_change
FROM card_txns JOIN $card_share_features USING (txkey)
WHERE ratio_change IS NOT NULL
