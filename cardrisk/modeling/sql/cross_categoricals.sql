WITH categorised AS (
    SELECT txkey, label, in_fit,
           unnest(['mcc+stocn', 'mchno+hour', 'etymd+ecfg+flg_3dsmk']) AS name,
           unnest([[mcc, stocn], [mchno, hour], [etymd, ecfg, flg_3dsmk]]) AS category
    FROM $categories
)
SELECT txkey, name AS cross_name, seen_count, seen_frauds, encoded FROM $seen_in_category
