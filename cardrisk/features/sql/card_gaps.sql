-- The rows with a card and a time, each with the seconds since the card's previous such row.
SELECT *, second - lag(second) OVER (PARTITION BY cano ORDER BY second, batch, seq, txkey) AS gap
FROM $history
WHERE cano IS NOT NULL AND second IS NOT NULL
