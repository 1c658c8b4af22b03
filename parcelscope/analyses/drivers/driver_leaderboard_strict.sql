-- The first and last five places of each station, ties going to the lower driver id.
WITH qualified AS (
    SELECT station_id, station_code, driver_id, driver_name, count(*) AS attempts,
           count(*) FILTER (status = 'delivered') AS delivered,
           round((100 * delivered / attempts)::DECIMAL(38, 10), 2)::DOUBLE AS success_pct
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    JOIN drivers USING (driver_id)
    WHERE attempt_number = 1
    GROUP BY station_id, station_code, driver_id, driver_name
    HAVING attempts >= 500
), places AS (
    SELECT *, row_number() OVER (station ORDER BY success_pct DESC, driver_id) AS place,
           count(*) OVER station AS field
    FROM qualified
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_code, driver_id, if(place <= 5, 'top 5', 'bottom 5') AS cohort, place, attempts,
       success_pct
FROM places
WHERE place <= 5 OR place > field - 5
