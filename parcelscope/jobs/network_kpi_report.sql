-- The network's headline figures.
WITH deliveries AS (
    SELECT package_id, bool_or(attempt_time::DATE <= promised_date) IS TRUE AS on_time
    FROM delivery_attempts JOIN packages USING (package_id)
    WHERE status = 'delivered'
    GROUP BY ALL
), attempted AS (
    SELECT package_id, NOT bool_or(status = 'delivered') AS lost FROM delivery_attempts GROUP BY ALL
)
SELECT (SELECT round((100 * avg((status = 'delivered')::INT))::DECIMAL(38, 10), 2)::DOUBLE
        FROM delivery_attempts WHERE attempt_number = 1) AS first_attempt_success_pct,
       (SELECT round((100 * avg(on_time::INT))::DECIMAL(38, 10), 2)::DOUBLE
        FROM deliveries) AS on_time_pct,
       (SELECT round((100 * avg(lost::INT))::DECIMAL(38, 10), 2)::DOUBLE
        FROM attempted) AS undelivered_pct,
       (SELECT count(*) FROM packages JOIN routes USING (route_id)) AS routed_packages
