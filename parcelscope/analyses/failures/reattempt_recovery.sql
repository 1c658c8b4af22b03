-- What became of the packages whose earliest first attempt failed, per reason.
WITH earliest AS (
    SELECT * FROM delivery_attempts
    WHERE attempt_time NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY package_id, attempt_number ORDER BY attempt_time, attempt_id) = 1
)
SELECT a.failure_reason, count(*) AS failed_packages, count(b.attempt_id) AS reattempted,
       count(*) FILTER (b.status = 'delivered') AS recovered,
       100 * recovered / nullif(reattempted, 0) AS recovery_pct,
       median((epoch_us(b.attempt_time) - epoch_us(a.attempt_time)) / 3.6e9) AS median_wait_hours
FROM earliest a
LEFT JOIN earliest b ON b.package_id = a.package_id AND b.attempt_number = 2
WHERE a.attempt_number = 1 AND a.status = 'failed'
GROUP BY a.failure_reason
