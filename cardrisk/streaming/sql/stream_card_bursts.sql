WITH gaps AS (
    SELECT cano, second, conam, second - lag(second) OVER (PARTITION BY cano ORDER BY second) AS gap
    FROM $feed
    WHERE cano IS NOT NULL AND second IS NOT NULL
),
runs AS (SELECT *, count(*) FILTER (gap >= 600) OVER (PARTITION BY cano ORDER BY second) AS run FROM gaps)
SELECT cano, min(second) AS start_second, max(second) AS end_second, count(*) AS txn_count,
       coalesce(sum(conam), 0) AS total_amount
FROM runs
GROUP BY cano, run
HAVING count(*) >= 3
