-- First attempts and their failures per zone type, day type and hour.
SELECT zone_type, if(isodow(attempt_time) <= 5, 'weekday', 'weekend') AS day_type,
       hour(attempt_time) AS hour_of_day, count(*) AS first_attempts,
       count(*) FILTER (status = 'failed') AS failures,
       count(*) FILTER (status = 'failed' AND failure_reason = 'customer_not_home') AS not_home,
       100 * avg((status = 'failed')::INT) AS failure_rate_pct
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
WHERE attempt_number = 1 AND attempt_time NOTNULL
GROUP BY ALL
