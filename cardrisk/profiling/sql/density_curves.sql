-- The kernel density of every plotted feature and label, with the size and bandwidth of its sample.
WITH plotted AS (
    SELECT label, average_use_frequency, difference_seconds::DOUBLE AS difference_seconds, avg_interval, std_interval,
           CASE WHEN mcc_count_per_cano IS NOT NULL THEN conam_diff_mcc END AS conam_diff_mcc,
           CASE WHEN conam_diff_mcc IS NOT NULL THEN mcc_count_per_cano::DOUBLE END AS mcc_count_per_cano,
           city_score, country_score
    FROM $featured_history
    WHERE label IN (0, 1)
),
samples AS (UNPIVOT plotted ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value),
curves AS (
    SELECT feature, label, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lowest, max(value) AS highest
    FROM samples
    GROUP BY feature, label
    HAVING lowest < highest
),
grid AS (
    SELECT feature, label, h, point, lowest - 3 * h + point * (highest - lowest + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM curves)
)
SELECT feature, label, point, count(*) AS value_count, h AS bandwidth, x,
       avg(exp(-0.5 * pow((x - value) / h, 2))) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN samples USING (feature, label)
GROUP BY feature, label, point, h, x
