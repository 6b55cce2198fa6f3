SELECT mcc, median(conam) AS median_conam_per_mcc
FROM $history
WHERE mcc IS NOT NULL AND conam IS NOT NULL
GROUP BY mcc
