SELECT mchno, window_start, count(*) AS txn_count, count(DISTINCT cano) AS card_count,
       coalesce(sum(conam), 0) AS total_amount
FROM (SELECT *, second - day_second % 900 - unnest([0, 900, 1800, 2700]) AS window_start FROM $feed)
WHERE mchno IS NOT NULL AND second IS NOT NULL
GROUP BY mchno, window_start
