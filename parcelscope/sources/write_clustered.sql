-- Routes, packages and attempts per station day, which the stored layout must preserve.
SELECT station_id, route_date, count(DISTINCT route_id) AS routes,
       count(DISTINCT package_id) AS packages, count(attempt_id) AS attempts
FROM routes
LEFT JOIN packages USING (route_id)
LEFT JOIN delivery_attempts USING (package_id)
GROUP BY ALL
