SELECT row_number() OVER (ORDER BY cano NULLS LAST, locdt NULLS LAST, batch, seq, txkey)::INTEGER AS position,
       txkey, chid, cano, locdt, loctm, conam, mchno, label
FROM $history
QUALIFY position <= 5
