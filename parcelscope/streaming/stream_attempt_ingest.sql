-- The attempts table once the whole feed has arrived.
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
)
SELECT * FROM new_attempts
