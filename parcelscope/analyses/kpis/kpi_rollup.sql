-- Delivery counts and rates per station, city and zone type, and for the network.
SELECT CASE WHEN grouping(station_code) = 0 THEN 'station' WHEN grouping(city) = 0 THEN 'city'
            WHEN grouping(zone_type) = 0 THEN 'zone' ELSE 'network' END AS level,
       coalesce(station_code, city, zone_type, 'all') AS label,
       count(DISTINCT package_id) AS packages,
       count(DISTINCT package_id) FILTER (attempt_id NOTNULL) AS attempted,
       count(DISTINCT package_id) FILTER (status = 'delivered') AS delivered,
       count(DISTINCT package_id)
           FILTER (status = 'delivered' AND attempt_time::DATE <= promised_date) AS on_time,
       100 * on_time / nullif(delivered, 0) AS on_time_pct,
       100 * (attempted - delivered) / nullif(attempted, 0) AS undelivered_pct
FROM packages
JOIN routes USING (route_id)
JOIN delivery_stations USING (station_id)
LEFT JOIN delivery_attempts USING (package_id)
GROUP BY GROUPING SETS ((station_code), (city), (zone_type), ())
HAVING count(*) > 0
