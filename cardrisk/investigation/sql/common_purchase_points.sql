WITH visits AS (
    SELECT cano, mchno, locdt,
           min(locdt::BIGINT) FILTER (label = 1) OVER (PARTITION BY cano) AS fraud_day,
           locdt BETWEEN fraud_day - 14 AND fraud_day - 1 AS exposes
    FROM card_txns
    WHERE cano IS NOT NULL AND locdt IS NOT NULL
)
SELECT mchno,
       count(DISTINCT cano) FILTER (exposes) AS exposed_count,
       count(DISTINCT cano) AS card_count,
       exposed_count / card_count AS exposed_share,
       exposed_share / (SELECT count(DISTINCT cano) FILTER (fraud_day IS NOT NULL) / count(DISTINCT cano) FROM visits)
           AS lift,
       min(locdt) FILTER (exposes) AS first_day,
       max(locdt) FILTER (exposes) AS last_day
FROM visits
WHERE mchno IS NOT NULL
GROUP BY mchno
HAVING exposed_count >= 2
