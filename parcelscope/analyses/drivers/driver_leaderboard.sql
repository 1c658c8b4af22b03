-- The drivers on the five best and five worst ranks of each station.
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
SELECT station_code, cohort, driver_name, attempts, success_pct
FROM cohorts
WHERE cohort NOTNULL
ORDER BY station_code, success_pct DESC, driver_name
