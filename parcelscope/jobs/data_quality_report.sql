-- The ten checks of the basic audit.
SELECT check_name, value, if(check_name ^@ 'rows_', value > 0, value = 0) AS passed
FROM (VALUES
    ('rows_delivery_stations', (SELECT count(*) FROM delivery_stations)),
    ('rows_drivers', (SELECT count(*) FROM drivers)),
    ('rows_routes', (SELECT count(*) FROM routes)),
    ('rows_packages', (SELECT count(*) FROM packages)),
    ('rows_delivery_attempts', (SELECT count(*) FROM delivery_attempts)),
    ('orphan_packages', (SELECT count(*) FROM packages ANTI JOIN routes USING (route_id))),
    ('packages_without_attempts', (
        SELECT count(*) FROM packages ANTI JOIN delivery_attempts USING (package_id))),
    ('delivered_with_reason', (
        SELECT count(failure_reason) FROM delivery_attempts WHERE status = 'delivered')),
    ('failed_without_reason', (
        SELECT count(*) - count(failure_reason) FROM delivery_attempts WHERE status = 'failed')),
    ('duplicate_attempts', (
        SELECT count(*) FROM (
            SELECT 1 FROM delivery_attempts
            GROUP BY package_id, attempt_number
            HAVING count(*) > 1)))
) checks (check_name, value)
