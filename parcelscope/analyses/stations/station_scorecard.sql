-- Each station's first attempts and route averages, lowest success first.
WITH tries AS (
    SELECT station_id, count(*) AS firsts, 100 * avg((status = 'delivered')::INT) AS success
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    WHERE attempt_number = 1
    GROUP BY ALL
), tours AS (
    SELECT station_id, avg(planned_stops) AS stops,
           avg(100 * (actual_duration_min / nullif(planned_duration_min, 0) - 1)) AS overrun
    FROM routes
    GROUP BY ALL
)
SELECT station_code, city, zone_type, firsts AS packages,
       round(success::DECIMAL(38, 10), 2)::DOUBLE AS first_attempt_success_pct,
       round(stops::DECIMAL(38, 10), 0)::DOUBLE AS avg_stops_per_route,
       round(overrun::DECIMAL(38, 10), 1)::DOUBLE AS avg_route_overrun_pct
FROM delivery_stations JOIN tries USING (station_id) JOIN tours USING (station_id)
ORDER BY first_attempt_success_pct, station_code
