WITH stored AS $history,
cards AS (
    SELECT cano, count(*) AS on_card, max(locdt) AS last_day, median(conam) AS card_median FROM stored GROUP BY cano
),
visits AS (SELECT cano, mchno, count(*) AS at_merchant FROM stored GROUP BY ALL),
stays AS (SELECT cano, stocn, count(*) AS in_country FROM stored GROUP BY ALL),
categories AS (SELECT mcc, median(conam) AS category_median FROM stored GROUP BY mcc),
merchants AS (SELECT mchno, median(conam) AS merchant_median FROM stored GROUP BY mchno)
SELECT txkey,
       CASE WHEN cano IS NOT NULL THEN coalesce(on_card, 0) END AS total_transactions,
       CASE WHEN cano IS NOT NULL AND mchno IS NOT NULL THEN coalesce(at_merchant, 0) END AS card_merchant_count,
       CASE WHEN cano IS NOT NULL AND stocn IS NOT NULL THEN coalesce(in_country, 0) END AS card_country_count,
       locdt::BIGINT - last_day AS days_since_history,
       conam - card_median AS conam_diff_card,
       conam - category_median AS conam_diff_mcc,
       conam - merchant_median AS conam_diff_mchno
FROM $feed
LEFT JOIN cards USING (cano)
LEFT JOIN visits USING (cano, mchno)
LEFT JOIN stays USING (cano, stocn)
LEFT JOIN categories USING (mcc)
LEFT JOIN merchants USING (mchno)
