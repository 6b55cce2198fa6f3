SELECT *, (txn_count - min(txn_count) OVER alike) / nullif(max(txn_count) OVER alike - min(txn_count) OVER alike, 0)
          * 100 AS score
FROM $card_location_counts
WINDOW alike AS (PARTITION BY kind)
