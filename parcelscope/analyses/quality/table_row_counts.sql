-- The number of rows in each table.
SELECT 'delivery_stations' AS table_name, (SELECT count(*) FROM delivery_stations) AS "rows"
UNION ALL SELECT 'drivers', (SELECT count(*) FROM drivers)
UNION ALL SELECT 'routes', (SELECT count(*) FROM routes)
UNION ALL SELECT 'packages', (SELECT count(*) FROM packages)
UNION ALL SELECT 'delivery_attempts', (SELECT count(*) FROM delivery_attempts)
