SELECT DISTINCT cano, mad_conam FROM card_txns JOIN $amount_spread_features USING (txkey) WHERE mad_conam IS NOT NULL
