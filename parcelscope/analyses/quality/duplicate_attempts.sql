-- Packages and attempt numbers that were recorded more than once.
SELECT package_id, attempt_number, count(*) AS n
FROM delivery_attempts
GROUP BY ALL
HAVING n > 1
