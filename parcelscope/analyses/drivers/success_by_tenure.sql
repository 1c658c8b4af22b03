-- First-attempt success by the driver's tenure on the day of the route.
SELECT CASE WHEN route_date < hire_date + 90 THEN '1: rookie (<90d)'
            WHEN route_date < hire_date + 365 THEN '2: developing (90-365d)'
            ELSE '3: experienced (>1y)' END AS tenure_bucket,
       count(*) AS first_attempts,
       round((100 * avg((status = 'delivered')::INT))::DECIMAL(38, 10), 2)::DOUBLE AS success_pct
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN drivers USING (driver_id)
WHERE attempt_number = 1
GROUP BY ALL
ORDER BY tenure_bucket
