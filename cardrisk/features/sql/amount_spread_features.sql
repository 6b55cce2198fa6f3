WITH amounts AS (SELECT txkey, cano, conam, median(conam) OVER (PARTITION BY cano) AS middle FROM $history),
     spreads AS (SELECT cano, median(abs(conam - middle)) AS mad_conam FROM amounts GROUP BY cano)
SELECT txkey, mad_conam, conam - mad_conam AS conam_diff_from_mad
FROM amounts LEFT JOIN spreads USING (cano)
