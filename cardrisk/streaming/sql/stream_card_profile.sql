SELECT cano, count(*) AS total_transactions, min(locdt) AS first_use_date, max(locdt) AS last_use_date,
       (max(locdt)::BIGINT - min(locdt) + 1) / count(*) AS average_use_frequency,
       avg(conam) AS mean_amount, stddev_samp(conam) AS std_amount, max(second) AS last_second,
       CASE WHEN count(second) < 2 THEN -1 ELSE (max(second) - min(second)) / (count(second) - 1) END AS avg_interval
FROM $history
WHERE cano IS NOT NULL
GROUP BY cano
