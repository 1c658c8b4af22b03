-- Each station's second attempts and their cost, shared among the remedies for the failures before
-- them.
WITH remedies (failure_reason, remedy) AS (
    VALUES ('customer_not_home', 'lockers_and_windows'), ('access_problem', 'building_access'),
           ('address_issue', 'address_validation'), ('package_damaged', 'handling'),
           ('out_of_time', 'route_planning')
), causes AS (
    SELECT package_id, remedy, 1 / count(*) OVER (PARTITION BY package_id) AS blame
    FROM delivery_attempts LEFT JOIN remedies USING (failure_reason)
    WHERE attempt_number = 1 AND status = 'failed'
), retried AS (
    SELECT package_id, count(*) AS n FROM delivery_attempts WHERE attempt_number = 2 GROUP BY ALL
)
SELECT station_code, coalesce(remedy, 'unexplained') AS countermeasure,
       fsum(n * coalesce(blame, 1)) AS retries, 2.50 * retries AS avoidable_cost_eur,
       100 * retries / sum(retries) OVER (PARTITION BY station_id) AS pct_of_station
FROM retried
JOIN packages USING (package_id)
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
LEFT JOIN causes USING (package_id)
GROUP BY station_id, station_code, remedy
