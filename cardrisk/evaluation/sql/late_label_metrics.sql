WITH scores AS (SELECT txkey, flagged FROM $usable_scores WHERE label IS NULL),
reports AS (SELECT * FROM $decided_reports JOIN scores USING (txkey)),
verdicts AS (
    SELECT days.report_day, flagged, label
    FROM (SELECT DISTINCT report_day FROM reports) AS days JOIN reports ON reports.report_day <= days.report_day
    QUALIFY row_number() OVER (PARTITION BY days.report_day, txkey ORDER BY reports.report_day DESC, report_id DESC) = 1
)
SELECT report_day,
       count(*) FILTER (flagged AND label = 1) AS tp,
       count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn,
       count(*) FILTER (NOT flagged AND label = 0) AS tn,
       (SELECT count(*) FROM scores) - count(*) AS pending,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM verdicts
GROUP BY report_day
