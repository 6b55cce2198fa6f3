WITH present AS (SELECT * FROM $input_values WHERE value IS NOT NULL),
names AS $input_names,
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS size,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
           END AS correlation
    FROM present AS a JOIN present AS b ON a.txkey = b.txkey AND a.feature < b.feature
    GROUP BY 1, 2
)
SELECT feature_a, feature_b, coalesce(size, 0) AS row_count, correlation
FROM names AS a (feature_a) JOIN names AS b (feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)
