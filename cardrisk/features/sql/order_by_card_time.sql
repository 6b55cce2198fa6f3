SELECT cano, row_number() OVER (PARTITION BY cano ORDER BY second, batch, seq, txkey) AS position, txkey
FROM $history
WHERE cano IS NOT NULL AND second IS NOT NULL
