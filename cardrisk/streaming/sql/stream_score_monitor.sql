SELECT coalesce(locdt, -1) AS locdt, count(score) AS scored_count, count(*) - count(score) AS unscored_count,
       count(*) FILTER (flagged) AS flagged_count, avg(flagged::INTEGER) AS alert_rate, avg(score) AS mean_score,
       count(*) FILTER (flagged AND label = 1) AS tp,
       count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (SELECT DISTINCT txkey FROM legacy_scores)
LEFT JOIN $usable_scores USING (txkey)
LEFT JOIN (SELECT txkey, locdt FROM card_txns) USING (txkey)
GROUP BY 1
