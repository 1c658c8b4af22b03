-- Seven figures of the tables as given, and of the rows that form a consistent network.
WITH sound_routes AS (
    SELECT * FROM routes SEMI JOIN delivery_stations USING (station_id)
    SEMI JOIN drivers USING (driver_id)
    WHERE route_date NOTNULL
), sound_packages AS (
    SELECT * FROM packages SEMI JOIN sound_routes USING (route_id) WHERE promised_date NOTNULL
), sound_attempts AS (
    SELECT DISTINCT ON (package_id, attempt_number) *
    FROM delivery_attempts SEMI JOIN sound_packages USING (package_id)
    WHERE attempt_time NOTNULL AND attempt_number IN (1, 2) AND status IN ('delivered', 'failed')
      AND (status = 'delivered') = (failure_reason ISNULL)
    ORDER BY attempt_time, attempt_id
), tries AS (
    SELECT * FROM (SELECT false AS clean, * FROM delivery_attempts
                   UNION ALL SELECT true, * FROM sound_attempts)
    LEFT JOIN packages USING (package_id)
    LEFT JOIN routes USING (route_id)
    LEFT JOIN delivery_stations USING (station_id)
), parcels AS (
    SELECT clean, route_id NOTNULL AS known, bool_or(status = 'delivered') AS delivered,
           bool_or(status = 'delivered' AND attempt_time::DATE <= promised_date) IS TRUE AS on_time
    FROM tries GROUP BY clean, package_id, route_id
), figures(measure, clean, amount) AS (
    SELECT 'routes', false, count(*) FROM routes
    UNION ALL SELECT 'routes', true, count(*) FROM sound_routes
    UNION ALL SELECT 'packages', false, count(*) FROM packages
    UNION ALL SELECT 'packages', true, count(*) FROM sound_packages
    UNION ALL SELECT 'attempts', clean, count(*) FROM tries GROUP BY clean
    UNION ALL SELECT 'first_attempt_success_pct', clean, 100 * avg((status = 'delivered')::INT)
              FROM tries WHERE attempt_number = 1 GROUP BY clean
    UNION ALL SELECT 'on_time_pct', clean, 100 * avg(on_time::INT)
              FROM parcels WHERE known AND delivered GROUP BY clean
    UNION ALL SELECT 'undelivered_pct', clean, 100 * avg((NOT delivered)::INT)
              FROM parcels GROUP BY clean
    UNION ALL SELECT 'reattempt_cost_eur', clean, round(2.5 * count(station_code))
              FROM tries WHERE attempt_number = 2 GROUP BY clean
)
SELECT measure,
       round(coalesce(max(amount) FILTER (NOT clean), absent)::DECIMAL(38, 10), 2)::DOUBLE
           AS raw_value,
       round(coalesce(max(amount) FILTER (clean), absent)::DECIMAL(38, 10), 2)::DOUBLE
           AS clean_value
FROM (VALUES ('routes', 0), ('packages', 0), ('attempts', 0), ('first_attempt_success_pct', NULL),
             ('on_time_pct', NULL), ('undelivered_pct', NULL), ('reattempt_cost_eur', 0)
     ) measures(measure, absent)
LEFT JOIN figures USING (measure)
GROUP BY measure, absent
