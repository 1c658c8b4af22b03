-- First-attempt success per station and day, over distinct scans.
SELECT station_code, attempt_time::DATE AS attempt_date, count(*) AS first_attempts,
       count(*) FILTER (status = 'delivered') AS delivered,
       100 * avg((status = 'delivered')::INT) AS success_pct
FROM (
    SELECT DISTINCT package_id, attempt_time, status
    FROM delivery_attempts
    WHERE attempt_number = 1 AND attempt_time NOTNULL
)
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
GROUP BY ALL
