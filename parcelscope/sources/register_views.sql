-- What each city has of each table.
SELECT city, count(DISTINCT station_id) AS stations,
       (SELECT count(*) FROM drivers JOIN delivery_stations home ON station_id = home_station_id
        WHERE home.city = site.city) AS drivers,
       count(DISTINCT route_id) AS routes, count(DISTINCT package_id) AS packages,
       count(attempt_id) AS attempts
FROM delivery_stations site
LEFT JOIN routes USING (station_id)
LEFT JOIN packages USING (route_id)
LEFT JOIN delivery_attempts USING (package_id)
GROUP BY city
