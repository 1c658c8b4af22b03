-- One line of history per package.
SELECT package_id, count(attempt_id) AS attempts,
       (min(attempt_time) FILTER (status = 'delivered'))::DATE AS delivered_date,
       delivered_date - promised_date AS days_late,
       CASE WHEN attempts = 0 THEN 'not_attempted'
            WHEN NOT bool_or(status = 'delivered') THEN 'undelivered'
            WHEN days_late ISNULL THEN 'undated'
            WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS outcome,
       last(failure_reason ORDER BY attempt_time NULLS FIRST, attempt_id)
           FILTER (status = 'failed') AS last_failure_reason
FROM packages LEFT JOIN delivery_attempts USING (package_id)
GROUP BY package_id, promised_date
