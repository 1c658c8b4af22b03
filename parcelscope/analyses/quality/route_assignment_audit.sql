-- Each route with each rule of assignment that it breaks.
SELECT DISTINCT a.route_id,
       if(a.station_id = b.station_id, 'repeated_tour', 'two_stations') AS rule_name
FROM routes a JOIN routes b USING (driver_id, route_date)
WHERE a.route_id <> b.route_id
UNION ALL
SELECT route_id, 'before_hire'
FROM routes JOIN drivers USING (driver_id) WHERE route_date < hire_date
UNION ALL
SELECT route_id, 'no_packages' FROM routes ANTI JOIN packages USING (route_id)
UNION ALL
SELECT route_id, 'bad_duration'
FROM routes WHERE least(planned_duration_min, actual_duration_min) <= 0
