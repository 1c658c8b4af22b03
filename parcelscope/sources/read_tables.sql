-- Feed records per day of their parsed date, with those whose text was unreadable.
WITH parsed AS (
    SELECT 'station_feed' AS feed_name, opened_date AS sent,
           CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date >= '0001'
                THEN try_cast(opened_date AS DATE) END AS calendar_day
    FROM station_feed
    UNION ALL
    SELECT 'driver_feed' AS feed_name, hire_date AS sent,
           CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date >= '0001'
                THEN try_cast(hire_date AS DATE) END AS calendar_day
    FROM driver_feed
    UNION ALL
    SELECT 'route_feed' AS feed_name, route_date AS sent,
           CASE WHEN route_date SIMILAR TO '\d{4}-\d\d-\d\d' AND route_date >= '0001'
                THEN try_cast(route_date AS DATE) END AS calendar_day
    FROM route_feed
    UNION ALL
    SELECT 'package_feed' AS feed_name, promised_date AS sent,
           CASE WHEN promised_date SIMILAR TO '\d{4}-\d\d-\d\d' AND promised_date >= '0001'
                THEN try_cast(promised_date AS DATE) END AS calendar_day
    FROM package_feed
    UNION ALL
    SELECT 'attempt_feed' AS feed_name, attempt_time AS sent,
           CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
                 AND attempt_time >= '0001'
                THEN try_cast(attempt_time AS TIMESTAMP) END::DATE AS calendar_day
    FROM attempt_feed
)
SELECT feed_name, calendar_day, count(*) AS records, count(sent) - count(calendar_day) AS unreadable
FROM parsed
GROUP BY ALL
