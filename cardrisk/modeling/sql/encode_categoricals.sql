WITH categorised AS (
    UNPIVOT $categories ON COLUMNS(* EXCLUDE (txkey, label, batch, in_fit)) INTO NAME name VALUE category
)
SELECT txkey, in_fit,
       max(encoded) FILTER (name = 'contp') AS contp_enc,
       max(encoded) FILTER (name = 'etymd') AS etymd_enc,
       max(encoded) FILTER (name = 'mcc') AS mcc_enc,
       max(encoded) FILTER (name = 'ecfg') AS ecfg_enc,
       max(encoded) FILTER (name = 'stocn') AS stocn_enc,
       max(encoded) FILTER (name = 'scity') AS scity_enc,
       max(encoded) FILTER (name = 'insfg') AS insfg_enc,
       max(encoded) FILTER (name = 'mchno') AS mchno_enc,
       max(encoded) FILTER (name = 'acqic') AS acqic_enc,
       max(encoded) FILTER (name = 'stscd') AS stscd_enc,
       max(encoded) FILTER (name = 'hcefg') AS hcefg_enc,
       max(encoded) FILTER (name = 'csmcu') AS csmcu_enc,
       max(encoded) FILTER (name = 'flg_3dsmk') AS flg_3dsmk_enc,
       max(encoded) FILTER (name = 'hour') AS hour_enc
FROM $seen_in_category
GROUP BY txkey, in_fit
