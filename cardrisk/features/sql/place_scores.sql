WITH counts AS (
    SELECT txkey,
           CASE WHEN cano IS NOT NULL AND scity IS NOT NULL THEN count(*) OVER (PARTITION BY cano, scity) END AS city,
           CASE WHEN cano IS NOT NULL AND stocn IS NOT NULL THEN count(*) OVER (PARTITION BY cano, stocn) END AS country
    FROM card_txns
)
SELECT txkey,
       city AS city_count,
       country AS country_count,
       (city - min(city) OVER ()) / nullif(max(city) OVER () - min(city) OVER (), 0) * 100 AS city_score,
       (country - min(country) OVER ()) / nullif(max(country) OVER () - min(country) OVER (), 0) * 100 AS country_score
FROM counts
