-- The percentage of delivered packages with a delivery by their promised date.
SELECT count(*) AS delivered_packages,
       round((100 * avg((on_time IS TRUE)::INT))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_pct
FROM (
    SELECT package_id, bool_or(attempt_time::DATE <= promised_date) AS on_time
    FROM delivery_attempts JOIN packages USING (package_id)
    WHERE status = 'delivered'
    GROUP BY ALL
)
