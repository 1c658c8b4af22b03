-- Every attempt with its package, route, station and driver's tenure.
SELECT attempt_id, package_id, attempt_number, attempt_time, status, failure_reason,
       route_id, service_type, promised_date, station_id, driver_id, route_date,
       station_code, zone_type, route_date - hire_date AS tenure_days
FROM delivery_attempts
LEFT JOIN packages USING (package_id)
LEFT JOIN routes USING (route_id)
LEFT JOIN delivery_stations USING (station_id)
LEFT JOIN drivers USING (driver_id)
