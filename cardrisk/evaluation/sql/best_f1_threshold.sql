WITH curve AS $precision_recall_curve,
     best AS (SELECT * FROM curve WHERE point > 0 ORDER BY f1 DESC, threshold LIMIT 1)
SELECT best.threshold, best.precision, best.recall, best.f1,
       CASE WHEN above.point > 0 THEN above.precision ELSE 0 END AS applied_precision,
       above.recall AS applied_recall,
       above.f1 AS applied_f1
FROM best JOIN curve AS above ON above.point = best.point - 1
