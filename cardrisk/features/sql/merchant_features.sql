SELECT txkey,
       CASE WHEN mchno IS NOT NULL THEN median(conam) OVER (PARTITION BY mchno) END AS median_conam_per_mchno,
       conam - median_conam_per_mchno AS conam_diff_mchno,
       CASE WHEN cano IS NOT NULL AND mchno IS NOT NULL
            THEN row_number() OVER (PARTITION BY cano, mchno ORDER BY locdt NULLS LAST, batch, seq, txkey)
       END AS mchno_count_per_cano,
       mchno_count_per_cano / count(*) OVER (PARTITION BY cano) AS mchno_freq_ratio
FROM $history
