-- The percentage of first attempts that deliver.
SELECT count(*) AS first_attempts,
       round((100 * avg((status = 'delivered')::INT))::DECIMAL(38, 10), 2)::DOUBLE
           AS first_attempt_success_pct
FROM delivery_attempts
WHERE attempt_number = 1
