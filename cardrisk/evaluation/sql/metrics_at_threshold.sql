SELECT count(*) FILTER (flagged AND label = 1) AS tp,
       count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn,
       count(*) FILTER (NOT flagged AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM $judged_scores
