-- The first-attempt failure rate of each service type.
SELECT service_type, count(*) AS first_attempts,
       round((100 * avg((status = 'failed')::INT))::DECIMAL(38, 10), 2)::DOUBLE AS failure_rate_pct
FROM delivery_attempts JOIN packages USING (package_id)
WHERE attempt_number = 1
GROUP BY ALL
