-- What the newest complete record of each key does to the stored table.
WITH station_winners AS (
    SELECT DISTINCT ON (station_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date >= '0001'
             THEN try_cast(opened_date AS DATE) END AS opened_date)
    FROM station_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), driver_winners AS (
    SELECT DISTINCT ON (driver_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
             THEN try_cast(hire_date AS DATE) END AS hire_date)
    FROM driver_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), route_winners AS (
    SELECT DISTINCT ON (route_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN route_date SIMILAR TO '\d{4}-\d\d-\d\d' AND route_date >= '0001'
             THEN try_cast(route_date AS DATE) END AS route_date)
    FROM route_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), package_winners AS (
    SELECT DISTINCT ON (package_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN promised_date SIMILAR TO '\d{4}-\d\d-\d\d' AND promised_date >= '0001'
             THEN try_cast(promised_date AS DATE) END AS promised_date)
    FROM package_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), attempt_winners AS (
    SELECT DISTINCT ON (attempt_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
              AND attempt_time >= '0001'
             THEN try_cast(attempt_time AS TIMESTAMP) END AS attempt_time)
    FROM attempt_feed
    WHERE COLUMNS(* EXCLUDE failure_reason) NOTNULL
    ORDER BY record_id DESC
)
SELECT 'delivery_stations' AS table_name, station_id AS row_key, record_id,
       CASE WHEN old.station_id ISNULL THEN 'inserted'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM station_winners
JOIN (SELECT * EXCLUDE record_id FROM station_winners) new USING (station_id)
LEFT JOIN delivery_stations old USING (station_id)
UNION ALL
SELECT 'drivers' AS table_name, driver_id AS row_key, record_id,
       CASE WHEN old.driver_id ISNULL THEN 'inserted'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM driver_winners
JOIN (SELECT * EXCLUDE record_id FROM driver_winners) new USING (driver_id)
LEFT JOIN drivers old USING (driver_id)
UNION ALL
SELECT 'routes' AS table_name, route_id AS row_key, record_id,
       CASE WHEN old.route_id ISNULL THEN 'inserted'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM route_winners
JOIN (SELECT * EXCLUDE record_id FROM route_winners) new USING (route_id)
LEFT JOIN routes old USING (route_id)
UNION ALL
SELECT 'packages' AS table_name, package_id AS row_key, record_id,
       CASE WHEN old.package_id ISNULL THEN 'inserted'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM package_winners
JOIN (SELECT * EXCLUDE record_id FROM package_winners) new USING (package_id)
LEFT JOIN packages old USING (package_id)
UNION ALL
SELECT 'delivery_attempts' AS table_name, attempt_id AS row_key, record_id,
       CASE WHEN old.attempt_id ISNULL THEN 'inserted'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM attempt_winners
JOIN (SELECT * EXCLUDE record_id FROM attempt_winners) new USING (attempt_id)
LEFT JOIN delivery_attempts old USING (attempt_id)
