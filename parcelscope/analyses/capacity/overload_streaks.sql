-- Runs of successive operating days above 90% of capacity.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY route_date DESC) AS age FROM days
), hot AS (
    SELECT *, age - row_number() OVER (PARTITION BY station_id ORDER BY age) AS streak
    FROM numbered
    WHERE volume > 0.9 * daily_capacity
)
SELECT station_code, min(route_date) AS start_date, max(route_date) AS end_date,
       count(*) AS operating_days, max(volume) AS peak_packages, min(age) = 1 AS ongoing
FROM hot
GROUP BY station_id, station_code, streak
