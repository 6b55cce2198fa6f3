SELECT locdt,
       row_number() OVER (PARTITION BY locdt ORDER BY max(score) DESC, cano)::INTEGER AS position,
       cano,
       first(txkey ORDER BY score DESC, txkey) AS top_txkey,
       max(score) AS top_score,
       count(*) AS scored_count,
       coalesce(sum(conam) FILTER (flagged), 0) AS flagged_amount
FROM $history JOIN $usable_scores USING (txkey)
WHERE cano IS NOT NULL AND locdt IS NOT NULL
GROUP BY locdt, cano
QUALIFY position <= 20
