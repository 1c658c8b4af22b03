-- Attempted packages without any delivery.
SELECT total_packages,
       nullif(total_packages, 0) - delivered AS undelivered,
       round((100 * undelivered / total_packages)::DECIMAL(38, 10), 2)::DOUBLE AS undelivered_pct
FROM (
    SELECT count(DISTINCT package_id) AS total_packages,
           count(DISTINCT package_id) FILTER (status = 'delivered') AS delivered
    FROM delivery_attempts
)
