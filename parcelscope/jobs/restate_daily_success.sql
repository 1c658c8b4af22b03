-- The days whose first-attempt counts differ before and after the attempt feed.
WITH attempt_winners AS (
    SELECT DISTINCT ON (attempt_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
              AND attempt_time >= '0001'
             THEN try_cast(attempt_time AS TIMESTAMP) END AS attempt_time)
    FROM attempt_feed
    WHERE COLUMNS(* EXCLUDE failure_reason) NOTNULL
    ORDER BY record_id DESC
), new_attempts AS (
    SELECT * FROM delivery_attempts ANTI JOIN attempt_winners USING (attempt_id)
    UNION ALL SELECT * EXCLUDE record_id FROM attempt_winners
), both_sides AS (
    SELECT *, false AS updated FROM delivery_attempts UNION ALL SELECT *, true FROM new_attempts
)
SELECT attempt_time::DATE AS attempt_date,
       count(*) FILTER (NOT updated) AS first_attempts_before,
       count(*) FILTER (updated) AS first_attempts_after,
       count(*) FILTER (NOT updated AND status = 'delivered') AS delivered_before,
       count(*) FILTER (updated AND status = 'delivered') AS delivered_after
FROM both_sides
WHERE attempt_number = 1
GROUP BY ALL
HAVING first_attempts_before <> first_attempts_after OR delivered_before <> delivered_after
