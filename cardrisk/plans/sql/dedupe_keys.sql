SELECT txkey, min(seq) AS seq FROM key_template WHERE txkey IS NOT NULL GROUP BY txkey
