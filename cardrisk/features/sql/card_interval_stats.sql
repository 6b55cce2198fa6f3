SELECT cano,
       count(second) AS timed_count,
       CASE WHEN count(second) < 2 THEN -1 ELSE avg(gap) END AS avg_interval,
       CASE WHEN count(second) < 2 THEN -1 ELSE stddev_samp(gap) END AS std_interval
FROM (SELECT DISTINCT cano FROM card_txns WHERE cano IS NOT NULL) LEFT JOIN $card_gaps USING (cano)
GROUP BY cano
