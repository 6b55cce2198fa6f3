WITH verdicts AS (
    SELECT * FROM $decided_reports
    QUALIFY row_number() OVER (PARTITION BY txkey ORDER BY report_day DESC, report_id DESC) = 1
)
SELECT txkey, txn.label AS old_label, coalesce(verdicts.label, txn.label) AS label, report_id, report_day,
       CASE WHEN verdicts.label IS NULL THEN 'untouched'
            WHEN txn.label IS NULL THEN 'added'
            WHEN txn.label = verdicts.label THEN 'confirmed'
            ELSE 'corrected'
       END AS action
FROM card_txns AS txn LEFT JOIN verdicts USING (txkey)
