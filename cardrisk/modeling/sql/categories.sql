-- Each transaction's categorical inputs as text.
SELECT txkey, label, batch, batch <= 2 AND coalesce(label IN (0, 1), false) AS in_fit,
       coalesce(COLUMNS(* EXCLUDE (txkey, label, batch))::VARCHAR, 'nan')
FROM (
    SELECT txkey, label, batch,
           contp, etymd, mcc, ecfg, stocn, scity, insfg, mchno, acqic, stscd, hcefg, csmcu, flg_3dsmk, hour
    FROM $history
)
