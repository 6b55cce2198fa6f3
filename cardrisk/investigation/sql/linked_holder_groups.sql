WITH links AS (SELECT DISTINCT chid AS member, cano AS link FROM card_txns WHERE chid IS NOT NULL)
SELECT DISTINCT chid, lowest AS group_id,
       count(DISTINCT chid) OVER own_group AS holder_count,
       count(DISTINCT cano) OVER own_group AS card_count,
       count(*) OVER own_group AS txn_count
FROM card_txns JOIN $lowest_linked_member ON member = chid
WINDOW own_group AS (PARTITION BY lowest)
