WITH merchants AS (SELECT mchno, count(*) AS group_count, avg(conam) AS group_mean_amount FROM $history GROUP BY mchno)
SELECT txkey, mchno, group_count, group_mean_amount FROM card_txns LEFT JOIN merchants USING (mchno)
