-- What becomes of each feed's records in a full load.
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
), code_owners AS (
    SELECT DISTINCT ON (station_code) * FROM station_winners ORDER BY station_id
), counts AS (
    SELECT 'delivery_stations' AS table_name, (SELECT count(*) FROM station_feed) AS records,
           (SELECT count(*) FROM station_feed WHERE COLUMNS(*) NOTNULL)
               - (SELECT count(*) FROM station_winners) + count(*) AS accepted,
           count(*) AS loaded, count(opened_date) AS dated
    FROM code_owners
    UNION ALL
    SELECT 'drivers', (SELECT count(*) FROM driver_feed),
           (SELECT count(*) FROM driver_feed WHERE COLUMNS(*) NOTNULL),
           count(*), count(hire_date)
    FROM driver_winners
    UNION ALL
    SELECT 'routes', (SELECT count(*) FROM route_feed),
           (SELECT count(*) FROM route_feed WHERE COLUMNS(*) NOTNULL),
           count(*), count(route_date)
    FROM route_winners
    UNION ALL
    SELECT 'packages', (SELECT count(*) FROM package_feed),
           (SELECT count(*) FROM package_feed WHERE COLUMNS(*) NOTNULL),
           count(*), count(promised_date)
    FROM package_winners
    UNION ALL
    SELECT 'delivery_attempts', (SELECT count(*) FROM attempt_feed),
           (SELECT count(*) FROM attempt_feed WHERE COLUMNS(* EXCLUDE failure_reason) NOTNULL),
           count(*), count(attempt_time)
    FROM attempt_winners
)
SELECT table_name, records, records - accepted AS rejected, accepted - loaded AS superseded, loaded,
       loaded - dated AS null_dates
FROM counts
