-- Second attempts per station and their cost, costliest first.
SELECT station_code, count(*) AS second_attempts,
       round(2.50 * second_attempts)::DOUBLE AS est_reattempt_cost_eur
FROM delivery_attempts
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
WHERE attempt_number = 2
GROUP BY station_id, station_code
ORDER BY second_attempts DESC, station_code
