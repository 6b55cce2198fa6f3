SELECT txkey,
       CASE WHEN mcc IS NOT NULL THEN median(conam) OVER (PARTITION BY mcc) END AS median_conam_per_mcc,
       conam - median_conam_per_mcc AS conam_diff_mcc,
       CASE WHEN cano IS NOT NULL AND mcc IS NOT NULL
            THEN row_number() OVER (PARTITION BY cano, mcc ORDER BY locdt NULLS LAST, batch, seq, txkey)
       END AS mcc_count_per_cano,
       mcc_count_per_cano / count(*) OVER (PARTITION BY cano) AS mcc_freq_ratio
FROM $history
