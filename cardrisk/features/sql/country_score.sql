SELECT DISTINCT cano, stocn, country_score FROM card_txns JOIN $place_scores USING (txkey) WHERE country_count > 0
