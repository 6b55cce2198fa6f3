WITH sent AS $feed,
linked AS (
    SELECT txkey, lag(txkey) OVER card AS previous_txkey, second - lag(second) OVER card AS gap
    FROM sent
    WHERE cano IS NOT NULL AND second IS NOT NULL
    WINDOW card AS (PARTITION BY cano ORDER BY second, sent_second, txkey)
)
SELECT txkey, previous_txkey, coalesce(gap, -1) AS difference_seconds FROM sent LEFT JOIN linked USING (txkey)
