SELECT txkey,
       CASE WHEN chid IS NOT NULL AND cano IS NOT NULL THEN count(*) OVER pair END AS card_transaction_count,
       CASE WHEN chid IS NOT NULL THEN count(*) OVER holder END AS customer_total_transactions,
       CASE WHEN chid IS NOT NULL AND cano IS NOT NULL
            THEN nullif(count(*) FILTER (locdt <= 30) OVER pair, 0) / count(*) FILTER (locdt <= 30) OVER holder
       END AS card_transaction_ratio_before_30,
       CASE WHEN chid IS NOT NULL AND cano IS NOT NULL
            THEN nullif(count(*) FILTER (locdt > 30) OVER pair, 0) / count(*) FILTER (locdt > 30) OVER holder
       END AS card_transaction_ratio_after_30,
       (card_transaction_ratio_after_30 - card_transaction_ratio_before_30) / card_transaction_ratio_before_30
           AS ratio_change
FROM card_txns
WINDOW pair AS (PARTITION BY chid, cano), holder AS (PARTITION BY chid)
