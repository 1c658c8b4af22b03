-- First-attempt failure rates on weekdays and at weekends.
SELECT if(isodow(attempt_time) <= 5, 'weekday', 'weekend') AS day_type, count(*) AS first_attempts,
       round((100 * avg((status = 'failed')::INT))::DECIMAL(38, 10), 2)::DOUBLE AS failure_rate_pct,
       round((100 * avg((not_home IS TRUE)::INT))::DECIMAL(38, 10), 2)::DOUBLE AS not_home_rate_pct
FROM (
    SELECT *, status = 'failed' AND failure_reason = 'customer_not_home' AS not_home
    FROM delivery_attempts
)
WHERE attempt_number = 1 AND attempt_time NOTNULL
GROUP BY ALL
