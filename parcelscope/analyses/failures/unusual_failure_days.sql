-- Station days whose failure rate is three standard errors above that of the 28 days before.
WITH days AS (
    SELECT station_id, station_code, route_date, count(*) AS n,
           count(*) FILTER (status = 'failed') AS failed
    FROM (SELECT package_id, min_by(status, attempt_id) AS status
          FROM delivery_attempts WHERE attempt_number = 1 GROUP BY package_id)
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    GROUP BY ALL
)
SELECT today.station_code, today.route_date, today.n AS first_attempts, today.failed AS failures,
       100 * today.failed / today.n AS failure_rate_pct,
       100 * sum(past.failed) / sum(past.n) AS usual_rate_pct,
       2 * (asin(sqrt(failure_rate_pct / 100)) - asin(sqrt(usual_rate_pct / 100)))
           / sqrt(1 / today.n + 1 / sum(past.n)) AS score
FROM days today JOIN days past USING (station_id)
WHERE today.route_date - past.route_date BETWEEN 1 AND 28
GROUP BY station_id, today.station_code, today.route_date, today.n, today.failed
HAVING sum(past.n) >= 200 AND score >= 3
