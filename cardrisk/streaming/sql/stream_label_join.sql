SELECT sent.txkey, cano, locdt, label, report_id, report_day - locdt AS delay_days,
       count(report_id) OVER (PARTITION BY sent.txkey) AS report_count
FROM $feed AS sent
LEFT JOIN $decided_reports AS report
    ON report.txkey = sent.txkey AND report_day BETWEEN locdt AND locdt::BIGINT + 30
QUALIFY row_number() OVER (PARTITION BY sent.txkey ORDER BY report_day DESC, report_id DESC) = 1
