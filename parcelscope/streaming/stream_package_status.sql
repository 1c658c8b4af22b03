-- Each package's latest attempt and earliest delivery.
SELECT package_id, count(*) OVER package AS attempts, attempt_time AS last_time,
       status AS last_status, failure_reason AS last_reason,
       min(if(status = 'delivered', attempt_time, NULL)) OVER package AS delivered_at
FROM delivery_attempts
WINDOW package AS (PARTITION BY package_id)
QUALIFY row_number() OVER (package ORDER BY attempt_time DESC NULLS LAST, attempt_id DESC) = 1
