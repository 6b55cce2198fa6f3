WITH recent AS (
    SELECT txkey,
           count(*) OVER last_hour AS count_1h,
           count(*) OVER last_day AS count_24h,
           coalesce(sum(conam) OVER last_hour, 0) AS amount_1h,
           coalesce(sum(conam) OVER last_day, 0) AS amount_24h,
           count(DISTINCT mchno) OVER last_day AS merchants_24h
    FROM $history
    WHERE cano IS NOT NULL AND second IS NOT NULL
    WINDOW last_hour AS (PARTITION BY cano ORDER BY second RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW),
           last_day AS (PARTITION BY cano ORDER BY second RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
)
SELECT * FROM (SELECT txkey FROM card_txns) LEFT JOIN recent USING (txkey)
