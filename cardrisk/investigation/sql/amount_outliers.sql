WITH members AS (
    SELECT txkey, conam, unnest(['cano', 'mchno', 'mcc']) AS dimension, unnest([cano, mchno, mcc::VARCHAR]) AS value
    FROM $history
    WHERE conam IS NOT NULL
),
centred AS (
    SELECT *, median(conam) OVER (PARTITION BY dimension, value) AS group_median FROM members WHERE value IS NOT NULL
)
SELECT txkey, dimension, conam, group_median,
       median(abs(conam - group_median)) OVER own_group AS group_mad,
       0.6745 * (conam - group_median) / nullif(group_mad, 0) AS robust_z
FROM centred
WINDOW own_group AS (PARTITION BY dimension, value)
QUALIFY count(*) OVER own_group >= 5 AND abs(robust_z) > 3.5
