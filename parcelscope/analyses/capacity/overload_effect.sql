-- First-attempt failure by the station's load that day and the driver's tenure.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
)
SELECT CASE WHEN volume >= daily_capacity THEN 'over'
            WHEN volume > 0.9 * daily_capacity THEN 'hot' ELSE 'ok' END AS load_band,
       CASE WHEN hire_date ISNULL THEN 'unknown'
            WHEN route_date < hire_date + 90 THEN 'rookie' ELSE 'seasoned' END AS driver_group,
       count(DISTINCT route_id) AS routes, count(*) AS first_attempts,
       100 * avg((status = 'failed')::INT) AS failure_rate_pct
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN days USING (station_id, route_date)
LEFT JOIN drivers USING (driver_id)
WHERE attempt_number = 1
GROUP BY ALL
