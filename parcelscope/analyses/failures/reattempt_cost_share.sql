-- Each station's retry cost and its share of the network's.
SELECT station_code, round(2.50 * retries)::DOUBLE AS est_reattempt_cost_eur,
       round(2.50 * all_retries)::DOUBLE AS network_cost_eur,
       round((100 * retries / all_retries)::DECIMAL(38, 10), 1)::DOUBLE AS pct_of_network_cost
FROM (
    SELECT station_code, count(*) AS retries, (sum(retries) OVER ())::BIGINT AS all_retries
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE attempt_number = 2
    GROUP BY station_id, station_code
)
