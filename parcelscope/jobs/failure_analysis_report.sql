-- One figure per failure reason, zone type, weekday and station with retries.
WITH placed AS (
    SELECT *
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
)
SELECT 'reason' AS section, failure_reason AS label, count(*)::DOUBLE AS value
FROM delivery_attempts WHERE attempt_number = 1 AND status = 'failed' GROUP BY label
UNION ALL
SELECT 'zone', zone_type, count(*)
FROM placed WHERE attempt_number = 1 AND status = 'failed' GROUP BY zone_type
UNION ALL
SELECT 'weekday', strftime(attempt_time, '%a') AS label,
       round((100 * avg((status = 'failed')::INT))::DECIMAL(38, 10), 2)::DOUBLE
FROM delivery_attempts WHERE attempt_number = 1 GROUP BY label
UNION ALL
SELECT 'cost', station_code, round(2.50 * count(*))::DOUBLE
FROM placed WHERE attempt_number = 2 GROUP BY station_id, station_code
