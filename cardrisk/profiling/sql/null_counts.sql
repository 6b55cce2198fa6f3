WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (batch, seq))) FROM $featured_history)
SELECT column_name, row_count - present AS null_count, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)
