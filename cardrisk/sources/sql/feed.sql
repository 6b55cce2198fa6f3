-- Each transaction of the feed once, prepared like the history.
WITH card_txns AS (SELECT DISTINCT * FROM txn_feed)
SELECT * FROM $history
