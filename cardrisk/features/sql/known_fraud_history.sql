WITH known AS (
    SELECT days.locdt, txn.cano, txn.mchno
    FROM (SELECT DISTINCT locdt FROM card_txns) AS days
    JOIN $decided_reports AS report ON report.report_day < days.locdt
    JOIN card_txns AS txn USING (txkey)
    QUALIFY row_number() OVER (PARTITION BY days.locdt, txkey ORDER BY report_day DESC, report_id DESC) = 1
        AND report.label = 1
),
by_card AS (SELECT locdt, cano, count(*) AS on_card FROM known GROUP BY ALL),
by_merchant AS (SELECT locdt, mchno, count(*) AS at_merchant FROM known GROUP BY ALL)
SELECT txkey,
       CASE WHEN locdt IS NOT NULL AND cano IS NOT NULL THEN coalesce(on_card, 0) END AS card_known_frauds,
       CASE WHEN locdt IS NOT NULL AND mchno IS NOT NULL THEN coalesce(at_merchant, 0) END AS merchant_known_frauds
FROM card_txns LEFT JOIN by_card USING (locdt, cano) LEFT JOIN by_merchant USING (locdt, mchno)
