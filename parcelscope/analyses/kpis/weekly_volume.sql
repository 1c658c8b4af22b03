-- Packages per Monday-based week of their route.
SELECT strftime(route_date, '%Y-%W') AS year_week, count(*) AS packages
FROM packages JOIN routes USING (route_id)
GROUP BY ALL
ORDER BY year_week NULLS FIRST
