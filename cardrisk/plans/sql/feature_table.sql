SELECT *, batch <= 2 AS in_training, coalesce(txkey IN (SELECT txkey FROM key_template), false) AS in_scoring
FROM $featured_history
