-- Each zone type's share of each reason's failed first attempts.
SELECT failure_reason, zone_type, count(*) AS failures,
       round((100 * failures / sum(failures) OVER reason)::DECIMAL(38, 10), 1)::DOUBLE
           AS pct_of_reason
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
WHERE attempt_number = 1 AND status = 'failed'
GROUP BY failure_reason, zone_type
WINDOW reason AS (PARTITION BY failure_reason)
