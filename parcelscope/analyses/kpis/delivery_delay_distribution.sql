-- Packages per service type and days between promise and first delivery.
SELECT service_type, days_late, count(*) AS packages, 100 * max(share) AS cumulative_pct
FROM (
    SELECT service_type, min(attempt_time)::DATE - promised_date AS days_late,
           cume_dist() OVER (PARTITION BY service_type ORDER BY days_late) AS share
    FROM delivery_attempts JOIN packages USING (package_id)
    WHERE status = 'delivered' AND attempt_time NOTNULL AND promised_date NOTNULL
    GROUP BY package_id, service_type, promised_date
)
GROUP BY ALL
