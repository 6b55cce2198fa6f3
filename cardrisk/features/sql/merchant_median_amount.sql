SELECT mchno, median(conam) AS median_conam_per_mchno
FROM $history
WHERE mchno IS NOT NULL AND conam IS NOT NULL
GROUP BY mchno
