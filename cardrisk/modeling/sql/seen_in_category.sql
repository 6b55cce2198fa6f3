-- For rows of (txkey, label, in_fit, name, category) named `categorised`: what each may see, and its rate.
SELECT txkey, in_fit, name,
       CASE WHEN in_fit THEN count(*) FILTER (in_fit) OVER earlier ELSE count(*) FILTER (in_fit) OVER whole
       END AS seen_count,
       CASE WHEN in_fit THEN count(*) FILTER (in_fit AND label = 1) OVER earlier
            ELSE count(*) FILTER (in_fit AND label = 1) OVER whole
       END AS seen_frauds,
       (seen_frauds + avg(label) FILTER (in_fit) OVER ()) / (seen_count + 1) AS encoded
FROM categorised
WINDOW whole AS (PARTITION BY name, category),
       earlier AS (PARTITION BY name, category ORDER BY md5(txkey || ':42'), txkey
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
