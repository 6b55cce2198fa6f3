SELECT pred, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, pred)::INTEGER AS position
FROM $align_to_template
WHERE pred IS NOT NULL
GROUP BY pred
