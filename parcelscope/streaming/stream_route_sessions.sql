-- Each route's runs of first attempts with no pause above 30 minutes.
WITH paused AS (
    SELECT route_id, attempt_time, status,
           attempt_time > lag(attempt_time) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM delivery_attempts JOIN packages USING (package_id)
    WHERE attempt_number = 1 AND attempt_time NOTNULL
    WINDOW in_order AS (PARTITION BY route_id ORDER BY attempt_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY route_id ORDER BY attempt_time) AS n
    FROM paused
)
SELECT route_id, min(attempt_time) AS first_scan, max(attempt_time) AS last_scan, count(*) AS scans,
       count(*) FILTER (status = 'failed') AS failures
FROM numbered
GROUP BY route_id, n
