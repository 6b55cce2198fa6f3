WITH cycles AS (
    SELECT txkey,
           lag(locdt) OVER (PARTITION BY cano ORDER BY locdt NULLS LAST, batch, seq, txkey) AS previous_day,
           count(*) OVER card AS total,
           min(locdt) OVER card AS first_day,
           max(locdt) OVER card AS last_day
    FROM card_txns
    WHERE cano IS NOT NULL
    WINDOW card AS (PARTITION BY cano)
)
SELECT txkey,
       previous_day AS previous_transaction_date,
       coalesce(TRY_CAST(locdt::BIGINT - previous_day AS INTEGER), -1) AS days_since_last_transaction,
       total AS total_transactions,
       first_day AS first_use_date,
       last_day AS last_use_date,
       TRY_CAST(last_day::BIGINT - first_day + 1 AS INTEGER) AS days_active,
       (last_day::BIGINT - first_day + 1) / total AS average_use_frequency
FROM card_txns LEFT JOIN cycles USING (txkey)
