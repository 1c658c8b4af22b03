-- Surplus feed records for each key that must be unique.
WITH surplus AS (
    SELECT 'station_feed' AS table_name,
           count(station_id) - count(DISTINCT station_id) AS station_id,
           count(station_code) - count(DISTINCT station_code) AS station_code
    FROM station_feed
    UNION ALL BY NAME
    SELECT 'driver_feed' AS table_name, count(driver_id) - count(DISTINCT driver_id) AS driver_id
    FROM driver_feed
    UNION ALL BY NAME
    SELECT 'route_feed' AS table_name, count(route_id) - count(DISTINCT route_id) AS route_id
    FROM route_feed
    UNION ALL BY NAME
    SELECT 'package_feed' AS table_name,
           count(package_id) - count(DISTINCT package_id) AS package_id
    FROM package_feed
    UNION ALL BY NAME
    SELECT 'attempt_feed' AS table_name,
           count(attempt_id) - count(DISTINCT attempt_id) AS attempt_id
    FROM attempt_feed
)
UNPIVOT surplus ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE violations
