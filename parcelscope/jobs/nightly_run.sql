-- Each station's totals once the feeds are applied.
WITH station_winners AS (
    SELECT DISTINCT ON (station_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date >= '0001'
             THEN try_cast(opened_date AS DATE) END AS opened_date)
    FROM station_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), new_stations AS (
    SELECT * FROM delivery_stations ANTI JOIN station_winners USING (station_id)
    UNION ALL SELECT * EXCLUDE record_id FROM station_winners
), route_winners AS (
    SELECT DISTINCT ON (route_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN route_date SIMILAR TO '\d{4}-\d\d-\d\d' AND route_date >= '0001'
             THEN try_cast(route_date AS DATE) END AS route_date)
    FROM route_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), new_routes AS (
    SELECT * FROM routes ANTI JOIN route_winners USING (route_id)
    UNION ALL SELECT * EXCLUDE record_id FROM route_winners
), package_winners AS (
    SELECT DISTINCT ON (package_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN promised_date SIMILAR TO '\d{4}-\d\d-\d\d' AND promised_date >= '0001'
             THEN try_cast(promised_date AS DATE) END AS promised_date)
    FROM package_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), new_packages AS (
    SELECT * FROM packages ANTI JOIN package_winners USING (package_id)
    UNION ALL SELECT * EXCLUDE record_id FROM package_winners
), attempt_winners AS (
    SELECT DISTINCT ON (attempt_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
              AND attempt_time >= '0001'
             THEN try_cast(attempt_time AS TIMESTAMP) END AS attempt_time)
    FROM attempt_feed
    WHERE COLUMNS(* EXCLUDE failure_reason) NOTNULL
    ORDER BY record_id DESC
), new_attempts AS (
    SELECT * FROM delivery_attempts ANTI JOIN attempt_winners USING (attempt_id)
    UNION ALL SELECT * EXCLUDE record_id FROM attempt_winners
)
SELECT station_id, station_code, daily_capacity, count(DISTINCT route_id) AS routes,
       count(DISTINCT package_id) AS packages,
       count(*) FILTER (attempt_number = 1) AS first_attempts,
       count(*) FILTER (attempt_number = 2) AS second_attempts,
       round((100 * avg((status = 'delivered')::INT) FILTER (attempt_number = 1))
                 ::DECIMAL(38, 10), 2)::DOUBLE AS first_attempt_success_pct
FROM new_stations
LEFT JOIN new_routes USING (station_id)
LEFT JOIN new_packages USING (route_id)
LEFT JOIN new_attempts USING (package_id)
GROUP BY ALL
