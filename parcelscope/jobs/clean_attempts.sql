-- The verdict on each attempt.
WITH checked AS (
    SELECT *,
           CASE WHEN package_id NOT IN (SELECT package_id FROM packages) THEN 'no_package'
                WHEN attempt_time ISNULL THEN 'no_time'
                WHEN attempt_number NOT IN (1, 2) THEN 'bad_number'
                WHEN status NOT IN ('delivered', 'failed') THEN 'bad_status'
                WHEN (status = 'failed') = (failure_reason ISNULL) THEN 'reason_mismatch'
           END AS defect
    FROM delivery_attempts
)
SELECT attempt_id, package_id,
       coalesce(defect, if(row_number() OVER copies = 1, 'kept', 'duplicate')) AS verdict
FROM checked
WINDOW copies AS (PARTITION BY package_id, attempt_number, defect ORDER BY attempt_time, attempt_id)
