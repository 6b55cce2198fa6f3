WITH split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?s)(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                           ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '(?s)("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM csv_lines
    WHERE line_text <> ''
),
texts AS (
    SELECT file_id, line.line_no, len(line.fields) = len(header.fields) AS fits,
           line.fields[list_position(header.fields, 'txkey')] AS txkey,
           line.fields[list_position(header.fields, 'locdt')] AS locdt,
           line.fields[list_position(header.fields, 'loctm')] AS loctm,
           line.fields[list_position(header.fields, 'chid')] AS chid,
           line.fields[list_position(header.fields, 'cano')] AS cano,
           line.fields[list_position(header.fields, 'conam')] AS conam,
           line.fields[list_position(header.fields, 'mcc')] AS mcc,
           line.fields[list_position(header.fields, 'mchno')] AS mchno,
           line.fields[list_position(header.fields, 'acqic')] AS acqic,
           line.fields[list_position(header.fields, 'scity')] AS scity,
           line.fields[list_position(header.fields, 'stocn')] AS stocn,
           line.fields[list_position(header.fields, 'contp')] AS contp,
           line.fields[list_position(header.fields, 'etymd')] AS etymd,
           line.fields[list_position(header.fields, 'ecfg')] AS ecfg,
           line.fields[list_position(header.fields, 'insfg')] AS insfg,
           line.fields[list_position(header.fields, 'stscd')] AS stscd,
           line.fields[list_position(header.fields, 'hcefg')] AS hcefg,
           line.fields[list_position(header.fields, 'csmcu')] AS csmcu,
           line.fields[list_position(header.fields, 'flg_3dsmk')] AS flg_3dsmk,
           line.fields[list_position(header.fields, 'bnsfg')] AS bnsfg,
           line.fields[list_position(header.fields, 'flbmk')] AS flbmk,
           line.fields[list_position(header.fields, 'ovrlt')] AS ovrlt,
           line.fields[list_position(header.fields, 'iterm')] AS iterm,
           line.fields[list_position(header.fields, 'label')] AS label,
           line.fields[list_position(header.fields, 'memo')] AS memo
    FROM split AS line LEFT JOIN (SELECT * FROM split WHERE line_no = 1) AS header USING (file_id)
    WHERE line.line_no > 1
),
checked AS (
    SELECT *,
           TRY_CAST(split_part(loctm, '.', 1) AS INTEGER) AS clock,
           CASE WHEN fits IS NOT TRUE THEN 'bad_shape'
                WHEN txkey IS NULL THEN 'no_key'
                WHEN NOT regexp_full_match(conam, '-?[0-9]+(\.[0-9]+)?') OR list_bool_or([
                    NOT regexp_full_match(code, '-?[0-9]+(\.[0-9]+)?')
                        OR TRY_CAST(split_part(code, '.', 1) AS INTEGER) IS NULL
                    FOR code IN [locdt, loctm, mcc, scity, stocn, contp, etymd, ecfg, insfg,
                                 stscd, hcefg, csmcu, flg_3dsmk, bnsfg, flbmk, ovrlt, iterm, label]
                    IF code IS NOT NULL
                ]) THEN 'bad_number'
                WHEN (clock BETWEEN 0 AND 235959 AND clock // 100 % 100 < 60 AND clock % 100 < 60) IS NOT TRUE
                THEN 'bad_time'
           END AS fault
    FROM texts
),
judged AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_key > 1 THEN 'repeat' ELSE 'ok' END) AS status
    FROM checked
    WINDOW same_key AS (PARTITION BY fault, txkey ORDER BY file_id, line_no)
),
good AS (
    SELECT file_id, line_no,
           txkey,
           TRY_CAST(split_part(locdt, '.', 1) AS INTEGER) AS locdt,
           TRY_CAST(split_part(loctm, '.', 1) AS INTEGER) AS loctm,
           chid,
           cano,
           TRY_CAST(conam AS DOUBLE) AS conam,
           TRY_CAST(split_part(mcc, '.', 1) AS INTEGER) AS mcc,
           mchno,
           acqic,
           TRY_CAST(split_part(scity, '.', 1) AS INTEGER) AS scity,
           TRY_CAST(split_part(stocn, '.', 1) AS INTEGER) AS stocn,
           TRY_CAST(split_part(contp, '.', 1) AS INTEGER) AS contp,
           TRY_CAST(split_part(etymd, '.', 1) AS INTEGER) AS etymd,
           TRY_CAST(split_part(ecfg, '.', 1) AS INTEGER) AS ecfg,
           TRY_CAST(split_part(insfg, '.', 1) AS INTEGER) AS insfg,
           TRY_CAST(split_part(stscd, '.', 1) AS INTEGER) AS stscd,
           TRY_CAST(split_part(hcefg, '.', 1) AS INTEGER) AS hcefg,
           TRY_CAST(split_part(csmcu, '.', 1) AS INTEGER) AS csmcu,
           TRY_CAST(split_part(flg_3dsmk, '.', 1) AS INTEGER) AS flg_3dsmk,
           TRY_CAST(split_part(bnsfg, '.', 1) AS INTEGER) AS bnsfg,
           TRY_CAST(split_part(flbmk, '.', 1) AS INTEGER) AS flbmk,
           TRY_CAST(split_part(ovrlt, '.', 1) AS INTEGER) AS ovrlt,
           TRY_CAST(split_part(iterm, '.', 1) AS INTEGER) AS iterm,
           TRY_CAST(split_part(label, '.', 1) AS INTEGER) AS label,
           memo
    FROM judged
    WHERE status = 'ok'
)
SELECT * FROM (SELECT file_id, line_no, status FROM judged) LEFT JOIN good USING (file_id, line_no)
