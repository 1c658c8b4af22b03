-- The figures of each station and day with a route.
WITH tours AS (
    SELECT station_id, route_date, count(*) AS routes, count(DISTINCT driver_id) AS drivers,
           sum(planned_duration_min)::BIGINT AS planned_min,
           sum(actual_duration_min)::BIGINT AS actual_min
    FROM routes
    GROUP BY ALL
), loads AS (
    SELECT station_id, route_date, count(DISTINCT package_id) AS packages,
           count(*) FILTER (attempt_number = 1) AS first_attempts,
           count(*) FILTER (attempt_number = 2) AS second_attempts,
           100 * avg((status = 'delivered')::INT) FILTER (attempt_number = 1) AS success_pct
    FROM routes
    LEFT JOIN packages USING (route_id)
    LEFT JOIN delivery_attempts USING (package_id)
    GROUP BY ALL
)
SELECT station_code, route_date, routes, drivers, planned_min, actual_min, packages,
       first_attempts, second_attempts, success_pct,
       100 * packages / nullif(daily_capacity, 0) AS utilization_pct
FROM tours JOIN loads USING (station_id, route_date) JOIN delivery_stations USING (station_id)
