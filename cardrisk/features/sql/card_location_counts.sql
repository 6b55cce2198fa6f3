SELECT kind, cano, place, count(*) AS txn_count
FROM (SELECT cano, unnest(['city', 'country']) AS kind, unnest([scity, stocn]) AS place FROM card_txns)
WHERE cano IS NOT NULL AND place IS NOT NULL
GROUP BY kind, cano, place
