SELECT txkey, cano, lag(stocn) OVER card AS from_stocn, lag(scity) OVER card AS from_scity, stocn, scity,
       second - lag(second) OVER card AS gap_seconds,
       row_number() OVER (PARTITION BY cano, stocn, scity ORDER BY second, batch, seq, txkey) = 1 AS new_place,
       row_number() OVER (PARTITION BY cano, stocn ORDER BY second, batch, seq, txkey) = 1 AS new_country
FROM $history
WHERE cano IS NOT NULL AND scity IS NOT NULL AND stocn IS NOT NULL AND second IS NOT NULL
WINDOW card AS (PARTITION BY cano ORDER BY second, batch, seq, txkey)
QUALIFY from_stocn <> stocn OR from_scity <> scity
