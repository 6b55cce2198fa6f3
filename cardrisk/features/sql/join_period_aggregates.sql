SELECT DISTINCT chid, cano, card_transaction_ratio_before_30, card_transaction_ratio_after_30
FROM card_txns JOIN $card_share_features USING (txkey)
WHERE card_transaction_ratio_before_30 IS NOT NULL AND card_transaction_ratio_after_30 IS NOT NULL
