SELECT DISTINCT cano, scity, city_score FROM card_txns JOIN $place_scores USING (txkey) WHERE city_count > 0
