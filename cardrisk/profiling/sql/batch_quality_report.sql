WITH marked AS (
    SELECT *,
           locdt <= max(locdt) OVER (ORDER BY batch GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late,
           row_number() OVER (PARTITION BY cano, mchno, locdt, loctm, conam ORDER BY batch, seq, txkey) > 1
               AND cano IS NOT NULL AND mchno IS NOT NULL AND locdt IS NOT NULL AND loctm IS NOT NULL
               AND conam IS NOT NULL AS is_double
    FROM $history
)
SELECT batch, min(locdt) AS first_day, max(locdt) AS last_day, count(*) AS row_count,
       count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS unlabelled,
       count(*) FILTER (chid IS NULL OR cano IS NULL) AS missing_owner,
       count(*) FILTER (conam IS NULL) AS missing_amount,
       count(*) FILTER (second IS NULL) AS bad_time,
       count(*) FILTER (is_late) AS late,
       count(*) FILTER (is_double) AS double_charges,
       count(*) FILTER (txkey IN (SELECT txkey FROM key_template)) AS requested
FROM marked
GROUP BY batch
