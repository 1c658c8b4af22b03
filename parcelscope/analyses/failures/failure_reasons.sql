-- Failed first attempts per reason, most frequent first.
WITH reasons AS (
    SELECT failure_reason, count(*) AS failures
    FROM delivery_attempts
    WHERE attempt_number = 1 AND status = 'failed'
    GROUP BY ALL
)
SELECT *, round((100 * failures / sum(failures) OVER ())::DECIMAL(38, 10), 1)::DOUBLE
              AS pct_of_failures
FROM reasons
ORDER BY failures DESC, failure_reason NULLS FIRST
