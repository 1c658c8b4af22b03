-- The success of experienced drivers less that of rookies.
WITH tries AS (
    SELECT coalesce(route_date - hire_date, 365) AS tenure, 100 * (status = 'delivered')::INT AS won
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN drivers USING (driver_id)
    WHERE attempt_number = 1
)
SELECT round((avg(won) FILTER (tenure < 90))::DECIMAL(38, 10), 2)::DOUBLE AS rookie_pct,
       round((avg(won) FILTER (tenure >= 365))::DECIMAL(38, 10), 2)::DOUBLE AS experienced_pct,
       (experienced_pct - rookie_pct)::DECIMAL(5, 2)::DOUBLE AS gap_points
FROM tries
