-- The running share of failed first attempts, from the most frequent reason down.
WITH reasons AS (
    SELECT failure_reason, count(*) AS failures
    FROM delivery_attempts
    WHERE attempt_number = 1 AND status = 'failed'
    GROUP BY ALL
)
SELECT *, round((100 * sum(failures) OVER so_far / sum(failures) OVER ())::DECIMAL(38, 10), 1)
              ::DOUBLE AS cumulative_pct
FROM reasons
WINDOW so_far AS (ORDER BY failures DESC, failure_reason NULLS FIRST)
ORDER BY failures DESC, failure_reason NULLS FIRST
