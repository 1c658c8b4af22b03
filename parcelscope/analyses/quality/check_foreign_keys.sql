-- Rows without a parent, for each link between two tables.
SELECT 'drivers' AS table_name, 'home_station_id' AS column_name, count(*) AS violations
FROM drivers ANTI JOIN delivery_stations ON home_station_id = station_id
UNION ALL
SELECT 'routes', 'station_id', count(*) FROM routes ANTI JOIN delivery_stations USING (station_id)
UNION ALL
SELECT 'routes', 'driver_id', count(*) FROM routes ANTI JOIN drivers USING (driver_id)
UNION ALL
SELECT 'packages', 'route_id', count(*) FROM packages ANTI JOIN routes USING (route_id)
UNION ALL
SELECT 'delivery_attempts', 'package_id', count(*)
FROM delivery_attempts ANTI JOIN packages USING (package_id)
