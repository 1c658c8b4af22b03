-- First-attempt success per tenure bucket and per leaderboard cohort.
WITH qualified AS (
    SELECT station_id, station_code, driver_id, driver_name, count(*) AS attempts,
           count(*) FILTER (status = 'delivered') AS delivered,
           round((100 * delivered / attempts)::DECIMAL(38, 10), 2)::DOUBLE AS success_pct
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    JOIN drivers USING (driver_id)
    WHERE attempt_number = 1
    GROUP BY station_id, station_code, driver_id, driver_name
    HAVING attempts >= 500
), cohorts AS (
    SELECT *,
           CASE WHEN rank() OVER (station ORDER BY success_pct DESC) <= 5 THEN 'top 5'
                WHEN rank() OVER (station ORDER BY success_pct) <= 5 THEN 'bottom 5' END AS cohort
    FROM qualified
    WINDOW station AS (PARTITION BY station_id)
)
SELECT CASE WHEN route_date < hire_date + 90 THEN '1: rookie (<90d)'
            WHEN route_date < hire_date + 365 THEN '2: developing (90-365d)'
            ELSE '3: experienced (>1y)' END AS segment,
       count(*) AS first_attempts,
       round((100 * avg((status = 'delivered')::INT))::DECIMAL(38, 10), 2)::DOUBLE AS success_pct
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN drivers USING (driver_id)
WHERE attempt_number = 1
GROUP BY ALL
UNION ALL
SELECT cohort, sum(attempts)::BIGINT,
       round((100 * sum(delivered) / sum(attempts))::DECIMAL(38, 10), 2)::DOUBLE
FROM cohorts
WHERE cohort NOTNULL
GROUP BY ALL
