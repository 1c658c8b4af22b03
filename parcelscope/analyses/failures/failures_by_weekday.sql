-- The first-attempt failure rate per weekday; attempts without a time form an extra 'Sun'.
SELECT coalesce(strftime(min(attempt_time), '%a'), 'Sun') AS weekday, count(*) AS first_attempts,
       round((100 * avg((status = 'failed')::INT))::DECIMAL(38, 10), 2)::DOUBLE AS failure_rate_pct
FROM delivery_attempts
WHERE attempt_number = 1
GROUP BY dayofweek(attempt_time)
ORDER BY dayofweek(attempt_time) NULLS FIRST
