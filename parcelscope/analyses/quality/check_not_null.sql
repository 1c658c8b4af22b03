-- Feed records that lack each required value, counting unreadable date text as lacking.
WITH missing AS (
    SELECT 'station_feed' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (record_id, logged_at) REPLACE (
            CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date >= '0001'
                 THEN try_cast(opened_date AS DATE) END AS opened_date)
        FROM station_feed
    )
    UNION ALL BY NAME
    SELECT 'driver_feed' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (record_id, logged_at) REPLACE (
            CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
                 THEN try_cast(hire_date AS DATE) END AS hire_date)
        FROM driver_feed
    )
    UNION ALL BY NAME
    SELECT 'route_feed' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (record_id, logged_at) REPLACE (
            CASE WHEN route_date SIMILAR TO '\d{4}-\d\d-\d\d' AND route_date >= '0001'
                 THEN try_cast(route_date AS DATE) END AS route_date)
        FROM route_feed
    )
    UNION ALL BY NAME
    SELECT 'package_feed' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (record_id, logged_at) REPLACE (
            CASE WHEN promised_date SIMILAR TO '\d{4}-\d\d-\d\d' AND promised_date >= '0001'
                 THEN try_cast(promised_date AS DATE) END AS promised_date)
        FROM package_feed
    )
    UNION ALL BY NAME
    SELECT 'attempt_feed' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (record_id, logged_at, failure_reason) REPLACE (
            CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
                  AND attempt_time >= '0001'
                 THEN try_cast(attempt_time AS TIMESTAMP) END AS attempt_time)
        FROM attempt_feed
    )
)
UNPIVOT missing ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE violations
