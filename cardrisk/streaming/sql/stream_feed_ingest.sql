SELECT * EXCLUDE (clock_ok, hour, day_second, second),
       CASE WHEN cano IS NULL THEN 'no_card' WHEN second IS NULL THEN 'bad_time' WHEN conam IS NULL THEN 'no_amount'
            ELSE 'ok'
       END AS status,
       TRY_CAST(sent_second::HUGEINT - second AS BIGINT) AS delay_seconds,
       coalesce(sent_second::HUGEINT - second > 3600, false) AS is_late
FROM $feed
