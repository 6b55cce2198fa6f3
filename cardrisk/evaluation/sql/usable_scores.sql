-- Each logged score in [0, 1] once, and whether it is above the fixed decision threshold.
SELECT DISTINCT txkey, label, score, score > '0.7551667421788241'::DOUBLE AS flagged
FROM legacy_scores
WHERE score BETWEEN 0 AND 1
  AND NOT isnan(score)  -- Parquet statistics leave NaN out, so the range test alone may be skipped
