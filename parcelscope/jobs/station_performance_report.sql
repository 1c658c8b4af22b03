-- Success, overrun and utilization of every station, and whether it runs hot.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), loads AS (
    SELECT station_id, avg(100 * volume / nullif(daily_capacity, 0)) AS utilization
    FROM days
    GROUP BY ALL
), tries AS (
    SELECT station_id, count(*) AS firsts, 100 * avg((status = 'delivered')::INT) AS success
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    WHERE attempt_number = 1
    GROUP BY ALL
), tours AS (
    SELECT station_id,
           avg(100 * (actual_duration_min / nullif(planned_duration_min, 0) - 1)) AS overrun
    FROM routes
    GROUP BY ALL
)
SELECT station_code, round(success::DECIMAL(38, 10), 2)::DOUBLE AS first_attempt_success_pct,
       round(overrun::DECIMAL(38, 10), 1)::DOUBLE AS avg_route_overrun_pct,
       round(utilization::DECIMAL(38, 10), 1)::DOUBLE AS avg_utilization_pct,
       utilization::DECIMAL(38, 10) > 90 AS running_hot
FROM delivery_stations
LEFT JOIN tries USING (station_id)
LEFT JOIN tours USING (station_id)
LEFT JOIN loads USING (station_id)
