WITH stored AS (SELECT * EXCLUDE (seq, clock_ok, hour, day_second, second) FROM $history),
     sent AS (SELECT * EXCLUDE (sent_second, clock_ok, hour, day_second, second) FROM $feed),
     alike AS (SELECT * FROM sent INTERSECT SELECT * EXCLUDE (label, batch) FROM stored)
SELECT sent.*, stored.label, coalesce(stored.batch, 4) AS batch,
       CASE WHEN stored.txkey IS NULL THEN 'inserted'
            WHEN sent.txkey IN (SELECT txkey FROM alike) THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM sent LEFT JOIN stored ON sent.txkey = stored.txkey
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN sent USING (txkey)
