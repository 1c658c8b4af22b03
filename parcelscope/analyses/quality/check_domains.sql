-- Values that are neither null nor on their column's documented list.
SELECT 'delivery_stations' AS table_name, 'zone_type' AS column_name, count(*) AS violations
FROM delivery_stations WHERE zone_type NOT IN ('urban', 'suburban', 'rural')
UNION ALL
SELECT 'packages', 'service_type', count(*)
FROM packages WHERE service_type NOT IN ('standard', 'prime_same_day')
UNION ALL
SELECT 'delivery_attempts', 'attempt_number', count(*)
FROM delivery_attempts WHERE attempt_number NOT IN (1, 2)
UNION ALL
SELECT 'delivery_attempts', 'status', count(*)
FROM delivery_attempts WHERE status NOT IN ('delivered', 'failed')
UNION ALL
SELECT 'delivery_attempts', 'failure_reason', count(*)
FROM delivery_attempts
WHERE failure_reason NOT IN (
    'customer_not_home', 'access_problem', 'address_issue', 'package_damaged', 'out_of_time')
