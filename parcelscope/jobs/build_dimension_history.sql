-- The versions of each station and driver: every record that differs from the one before it.
WITH stations AS (
    SELECT NULL AS record_id, NULL AS logged_at, * FROM delivery_stations
    UNION
    SELECT * REPLACE (
        CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date >= '0001'
             THEN try_cast(opened_date AS DATE) END AS opened_date)
    FROM station_feed WHERE COLUMNS(*) NOTNULL
), people AS (
    SELECT NULL AS record_id, NULL AS logged_at, * FROM drivers
    UNION
    SELECT * REPLACE (
        CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
             THEN try_cast(hire_date AS DATE) END AS hire_date)
    FROM driver_feed WHERE COLUMNS(*) NOTNULL
), states AS (
    SELECT 'delivery_stations' AS table_name, station_id AS row_key, record_id, logged_at,
           daily_capacity, NULL::BIGINT AS home_station_id,
           [station_code, city, zone_type, daily_capacity::TEXT, opened_date::TEXT] AS content
    FROM stations
    UNION ALL
    SELECT 'drivers', driver_id, record_id, logged_at, NULL, home_station_id,
           [driver_name, home_station_id::TEXT, hire_date::TEXT]
    FROM people
), changes AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY table_name, row_key ORDER BY record_id NULLS FIRST)
)
SELECT table_name, row_key, row_number() OVER in_order AS version, record_id,
       logged_at AS valid_from, lead(logged_at) OVER in_order AS valid_to,
       daily_capacity, home_station_id
FROM changes
WINDOW in_order AS (PARTITION BY table_name, row_key ORDER BY record_id NULLS FIRST)
