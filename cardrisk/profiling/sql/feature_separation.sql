WITH rounded AS (
    SELECT feature, label, round(value, 6) AS value FROM $input_values WHERE label IN (0, 1) AND value IS NOT NULL
),
ranked AS (
    SELECT feature, label,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
           sum(label) OVER up_to / nullif(sum(label) OVER whole, 0)
               - sum(1 - label) OVER up_to / nullif(sum(1 - label) OVER whole, 0) AS distance
    FROM rounded
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
       count(*) FILTER (label = 1) AS fraud_count,
       count(*) FILTER (label = 0) AS other_count,
       (avg(mid_rank) FILTER (label = 1) - (fraud_count + 1) / 2) / nullif(other_count, 0) AS auc,
       max(abs(distance)) AS ks
FROM $input_names LEFT JOIN ranked USING (feature)
GROUP BY feature
