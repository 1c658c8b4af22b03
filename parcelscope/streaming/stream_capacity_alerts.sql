-- The station days above 90% of capacity.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
)
SELECT station_code, route_date, volume AS packages, daily_capacity,
       if(volume >= daily_capacity, 'over', 'hot') AS level
FROM days
WHERE volume > 0.9 * daily_capacity
