WITH earlier AS (
    SELECT txkey,
           CASE WHEN cano IS NOT NULL THEN count(*) OVER card END AS card_count,
           CASE WHEN chid IS NOT NULL THEN rank() OVER (PARTITION BY chid ORDER BY second) - 1 END AS holder_count,
           CASE WHEN cano IS NOT NULL AND mcc IS NOT NULL
                THEN rank() OVER (PARTITION BY cano, mcc ORDER BY second) - 1 END AS card_mcc_count,
           CASE WHEN cano IS NOT NULL AND mchno IS NOT NULL
                THEN rank() OVER (PARTITION BY cano, mchno ORDER BY second) - 1 END AS card_merchant_count,
           CASE WHEN cano IS NOT NULL AND scity IS NOT NULL
                THEN rank() OVER (PARTITION BY cano, scity ORDER BY second) - 1 END AS card_city_count,
           CASE WHEN cano IS NOT NULL THEN median(conam) OVER card END AS card_median_amount,
           CASE WHEN mchno IS NOT NULL THEN avg(conam) OVER merchant END AS merchant_mean_amount
    FROM $history
    WHERE second IS NOT NULL
    WINDOW card AS (PARTITION BY cano ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           merchant AS (PARTITION BY mchno ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM (SELECT txkey FROM card_txns) LEFT JOIN earlier USING (txkey)
