SELECT txkey, clock_ok, CASE WHEN clock_ok THEN printf('%06d', loctm) END AS loctm, hour, day_second AS loctm_seconds
FROM $history
