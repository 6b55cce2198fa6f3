SELECT cano, row_number() OVER (PARTITION BY cano ORDER BY locdt NULLS LAST, batch, seq, txkey) AS position, txkey
FROM card_txns
WHERE cano IS NOT NULL
