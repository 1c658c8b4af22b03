-- Three-hour periods with at least 20 first attempts, of which at least 15% failed.
WITH counted AS (
    SELECT station_code, status,
           date_trunc('hour', attempt_time) - to_hours(unnest([0, 1, 2])) AS period_start
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE attempt_number = 1 AND attempt_time NOTNULL
)
SELECT station_code, period_start, count(*) AS first_attempts,
       count(*) FILTER (status = 'failed') AS failures,
       100 * failures / first_attempts AS failure_rate_pct
FROM counted
GROUP BY station_code, period_start
HAVING first_attempts >= 20 AND failures >= 0.15 * first_attempts
