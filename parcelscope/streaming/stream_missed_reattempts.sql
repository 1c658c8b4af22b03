-- Failed first attempts whose deadline has passed without a retry.
WITH failures AS (
    SELECT attempt_id, package_id, attempt_time AS failed_at,
           (attempt_time::DATE + 2)::TIMESTAMP AS deadline
    FROM delivery_attempts
    WHERE attempt_number = 1 AND status = 'failed' AND attempt_time NOTNULL
), retries AS (
    SELECT package_id, attempt_time AS retried_at
    FROM delivery_attempts
    WHERE attempt_number = 2 AND attempt_time NOTNULL
)
SELECT failures.*
FROM failures
ASOF LEFT JOIN retries ON retries.package_id = failures.package_id AND failed_at < retried_at
WHERE deadline <= (SELECT max(attempt_time) FROM delivery_attempts)
  AND (retried_at ISNULL OR retried_at >= deadline)
