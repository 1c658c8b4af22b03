-- The failure rate per month of tenure, against that of the veterans at the same stations.
WITH tries AS (
    SELECT least((route_date - hire_date) // 30, 12) AS tenure_month,
           (status = 'failed')::INT AS failed,
           avg(failed) FILTER (tenure_month = 12) OVER (PARTITION BY station_id) AS veteran_rate
    FROM (SELECT package_id, min_by(status, attempt_id) AS status
          FROM delivery_attempts WHERE attempt_number = 1 GROUP BY package_id)
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN drivers USING (driver_id)
    WHERE route_date >= hire_date
)
SELECT tenure_month, count(*) AS first_attempts, 100 * avg(failed) AS failure_rate_pct,
       100 * favg(veteran_rate) AS expected_pct, failure_rate_pct - expected_pct AS excess_points
FROM tries
WHERE veteran_rate NOTNULL
GROUP BY tenure_month
ORDER BY tenure_month
