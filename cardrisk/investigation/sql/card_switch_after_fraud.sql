WITH owned AS (SELECT * FROM card_txns WHERE chid IS NOT NULL AND cano IS NOT NULL AND locdt IS NOT NULL),
victims AS (SELECT chid, cano, min(locdt) AS fraud_day FROM owned WHERE label = 1 GROUP BY chid, cano),
uses AS (
    SELECT chid, victims.cano, fraud_day, owned.cano AS used,
           count(*) FILTER (label IS DISTINCT FROM 1 AND locdt < fraud_day) AS earlier,
           count(*) FILTER (label IS DISTINCT FROM 1 AND locdt > fraud_day) AS later
    FROM victims JOIN owned USING (chid)
    GROUP BY ALL
)
SELECT chid, cano, fraud_day,
       sum(earlier) FILTER (used = cano) / nullif(sum(earlier), 0) AS share_before,
       sum(later) FILTER (used = cano) / nullif(sum(later), 0) AS share_after,
       first(used ORDER BY later DESC, used) FILTER (used <> cano AND later > 0) AS next_cano,
       coalesce(max(later) FILTER (used <> cano), 0) AS next_count
FROM uses
GROUP BY chid, cano, fraud_day
