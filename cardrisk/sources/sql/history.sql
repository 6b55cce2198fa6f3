-- The transaction history with clean amounts and with each row's hour and time.
SELECT *, locdt::BIGINT * 86400 + day_second AS second
FROM (
    SELECT *,
           CASE WHEN clock_ok THEN loctm // 10000 END AS hour,
           CASE WHEN clock_ok THEN loctm // 10000 * 3600 + loctm // 100 % 100 * 60 + loctm % 100 END AS day_second
    FROM (
        SELECT * REPLACE (CASE WHEN isfinite(conam) THEN conam END AS conam),
               coalesce(loctm >= 0 AND loctm // 10000 <= 23 AND loctm // 100 % 100 <= 59 AND loctm % 100 <= 59, false)
                   AS clock_ok
        FROM card_txns
    )
)
