WITH frauds AS (SELECT * FROM $history WHERE label = 1 AND cano IS NOT NULL AND mchno IS NOT NULL),
     links AS (SELECT DISTINCT cano AS member, mchno AS link FROM frauds)
SELECT DISTINCT cano, lowest AS ring_id,
       count(DISTINCT cano) OVER ring AS card_count,
       count(DISTINCT mchno) OVER ring AS merchant_count,
       count(*) OVER ring AS fraud_count,
       coalesce(sum(conam) OVER ring, 0) AS fraud_amount
FROM frauds JOIN $lowest_linked_member ON member = cano
WINDOW ring AS (PARTITION BY lowest)
