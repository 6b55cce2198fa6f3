SELECT txkey, label, CASE label WHEN 1 THEN 9.35 ELSE 1 END::DOUBLE AS weight
FROM card_txns
WHERE batch <= 2 AND label IN (0, 1)
