-- The runway as it stood at the end of each past week, beside what then happened.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume,
           avg(volume) OVER (PARTITION BY station_id ORDER BY route_date ROWS 5 PRECEDING) AS load
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY station_id, station_code, daily_capacity, route_date
), weeks AS (
    SELECT station_id, max(route_date) AS as_of_date,
           sum(volume) / lag(sum(volume)) OVER (PARTITION BY station_id ORDER BY as_of_date) AS rise
    FROM days
    GROUP BY station_id, strftime(route_date, '%Y-%W')
), replays AS (
    SELECT station_code, daily_capacity, as_of_date, load,
           (SELECT avg(rise - 1) FROM weeks
            WHERE station_id = w.station_id AND as_of_date <= w.as_of_date) AS growth,
           (SELECT min(route_date) FROM days
            WHERE station_id = w.station_id AND route_date >= w.as_of_date
              AND load >= daily_capacity) AS full_date,
           (SELECT max(route_date) FROM days WHERE station_id = w.station_id) AS last_date
    FROM weeks w JOIN days d ON d.station_id = w.station_id AND route_date = as_of_date
    WHERE rise NOTNULL
)
SELECT station_code, as_of_date,
       CASE WHEN load >= daily_capacity THEN 0
            WHEN growth > 1e-12 THEN trunc((ln(daily_capacity) - ln(load)) / ln(1 + growth))
       END::BIGINT AS predicted_weeks,
       full_date, (full_date - as_of_date) // 7 AS actual_weeks,
       (last_date - as_of_date) // 7 AS observed_weeks,
       predicted_weeks - actual_weeks AS error_weeks
FROM replays
