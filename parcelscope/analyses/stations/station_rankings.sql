-- Each station's rank on five measures as they are reported.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), weeks AS (
    SELECT station_id, station_code, strftime(route_date, '%Y-%W') AS year_week,
           sum(volume)::BIGINT AS total,
           lag(total) OVER (PARTITION BY station_id ORDER BY year_week) AS previous
    FROM days
    GROUP BY station_id, station_code, year_week
), recent AS (
    SELECT station_id, station_code, daily_capacity,
           list_avg(max_by(volume, route_date, 6)) AS load,
           100 * load / nullif(daily_capacity, 0) AS utilization
    FROM days
    GROUP BY station_id, station_code, daily_capacity
), trends AS (
    SELECT station_id, avg(total / previous - 1) AS growth FROM weeks GROUP BY ALL
), tries AS (
    SELECT station_id, count(*) FILTER (attempt_number = 1) AS firsts,
           count(*) FILTER (attempt_number = 2) AS seconds,
           100 * avg((status = 'delivered')::INT) FILTER (attempt_number = 1) AS success
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    GROUP BY ALL
), tours AS (
    SELECT station_id,
           avg(100 * (actual_duration_min / nullif(planned_duration_min, 0) - 1)) AS overrun
    FROM routes
    GROUP BY ALL
)
SELECT station_code,
       rank() OVER (ORDER BY round(utilization::DECIMAL(38, 10), 1) DESC) AS utilization_rank,
       rank() OVER (ORDER BY round((100 * growth)::DECIMAL(38, 10), 2) DESC) AS growth_rank,
       rank() OVER (ORDER BY round(success::DECIMAL(38, 10), 2)) AS failure_rank,
       rank() OVER (ORDER BY round(overrun::DECIMAL(38, 10), 1) DESC) AS overrun_rank,
       rank() OVER (ORDER BY seconds DESC) AS cost_rank
FROM recent
JOIN trends USING (station_id)
JOIN tries USING (station_id)
JOIN tours USING (station_id)
WHERE growth NOTNULL AND firsts > 0
