WITH rounded AS (SELECT feature, batch <= 2 AS is_training, round(value, 6) AS value FROM $input_values),
edges AS (
    SELECT feature, list_distinct([ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS ascending
        FROM rounded WHERE is_training AND value IS NOT NULL GROUP BY feature
    )
),
bins AS (
    SELECT feature,
           count(*) FILTER (is_training) / nullif(sum(count(*) FILTER (is_training)) OVER whole, 0) AS p,
           count(*) FILTER (NOT is_training) / nullif(sum(count(*) FILTER (NOT is_training)) OVER whole, 0) AS q
    FROM rounded LEFT JOIN edges USING (feature)
    GROUP BY feature, CASE WHEN value IS NOT NULL THEN coalesce(len([edge FOR edge IN edges IF edge < value]), 0) END
    WINDOW whole AS (PARTITION BY feature)
)
SELECT names.feature, count(bins.feature)::INTEGER AS bin_count,
       sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001)))
           FILTER (p IS NOT NULL AND q IS NOT NULL) AS psi
FROM $input_names AS names LEFT JOIN bins ON names.feature = bins.feature
GROUP BY names.feature
