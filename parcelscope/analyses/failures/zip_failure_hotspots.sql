-- Each station's five postal codes with the most customer-side failures.
WITH codes AS (
    SELECT station_id, station_code, dest_zip, count(DISTINCT package_id) AS packages,
           count(DISTINCT package_id) FILTER (
               status = 'failed' AND failure_reason IN ('customer_not_home', 'access_problem')
           ) AS customer_failures
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE attempt_number = 1
    GROUP BY ALL
)
SELECT station_code, dest_zip, row_number() OVER worst_first AS place, packages, customer_failures,
       100 * customer_failures / packages AS failure_rate_pct
FROM codes
WHERE customer_failures > 0
WINDOW worst_first AS (PARTITION BY station_id ORDER BY customer_failures DESC, packages, dest_zip)
QUALIFY place <= 5
