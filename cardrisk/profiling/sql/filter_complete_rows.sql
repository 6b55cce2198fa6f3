SELECT * EXCLUDE (clock_ok, hour, day_second, second)
FROM $history
WHERE label IS NOT NULL AND conam IS NOT NULL AND mcc IS NOT NULL
