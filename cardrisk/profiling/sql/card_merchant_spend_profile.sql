SELECT cano, mchno, count(*) AS txn_count, count(*) / sum(count(*)) OVER (PARTITION BY cano) AS share,
       sum(conam) AS total_amount, stddev_samp(conam) AS std_amount
FROM $history
GROUP BY cano, mchno
QUALIFY cano IS NOT NULL AND mchno IS NOT NULL
