-- Hourly counts of the attempt feed's records, repeats and defects.
WITH distinct_records AS (
    SELECT *, count(*) AS copies,
           CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
                 AND attempt_time >= '0001'
                THEN try_cast(attempt_time AS TIMESTAMP) END AS scanned_at
    FROM attempt_feed
    GROUP BY ALL
)
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS records,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (attempt_id ISNULL OR package_id ISNULL OR attempt_number ISNULL
                        OR attempt_time ISNULL OR status ISNULL) AS incomplete,
       count(attempt_time) - count(scanned_at) AS unreadable_time,
       count(*) FILTER (status = if(failure_reason ISNULL, 'failed', 'delivered')) AS contradictory,
       count(*) FILTER (logged_at > scanned_at + INTERVAL 24 HOURS) AS late
FROM distinct_records
GROUP BY ALL
