SELECT txkey, cano, gap AS gap_seconds, count(*) OVER card AS gap_count,
       (ln(1 + gap) - avg(ln(1 + gap)) OVER card) / stddev_samp(ln(1 + gap)) OVER card AS gap_z
FROM $card_gaps
WHERE gap IS NOT NULL
WINDOW card AS (PARTITION BY cano)
QUALIFY min(gap) OVER card < max(gap) OVER card AND abs(gap_z) > 2.5
