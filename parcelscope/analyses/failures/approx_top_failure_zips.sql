-- Postal codes with at least one in 500 of all failed first attempts.
SELECT dest_zip, count(*) AS failures, (sum(failures) OVER ())::BIGINT AS total_failures
FROM delivery_attempts JOIN packages USING (package_id)
WHERE attempt_number = 1 AND status = 'failed'
GROUP BY dest_zip
QUALIFY 500 * failures >= total_failures
