-- Failed first attempts by zone type and reason, largest total first.
SELECT zone_type, count(*) AS total_failures,
       count(*) FILTER (failure_reason = 'customer_not_home') AS not_home,
       count(*) FILTER (failure_reason = 'access_problem') AS access_problem,
       count(*) FILTER (failure_reason = 'address_issue') AS address_issue,
       count(*) FILTER (failure_reason = 'out_of_time') AS out_of_time,
       count(*) FILTER (failure_reason = 'package_damaged') AS damaged
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
WHERE attempt_number = 1 AND status = 'failed'
GROUP BY ALL
ORDER BY total_failures DESC, zone_type
