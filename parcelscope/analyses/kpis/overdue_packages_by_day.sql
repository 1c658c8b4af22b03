-- Overdue packages per station and day, by listing every day on which each is overdue.
WITH deliveries AS (
    SELECT package_id, min(attempt_time)::DATE AS delivered_date, true AS delivered
    FROM delivery_attempts
    WHERE status = 'delivered'
    GROUP BY package_id
), owed AS (
    SELECT station_code, promised_date, (SELECT max(route_date) FROM routes) AS last_day,
           delivered_date
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    LEFT JOIN deliveries USING (package_id)
    WHERE delivered ISNULL OR delivered_date NOTNULL
), days AS (
    SELECT *, unnest(generate_series(
               promised_date, least(delivered_date - 1, last_day), INTERVAL 1 DAY
           ))::DATE AS calendar_day
    FROM owed
    WHERE last_day NOTNULL
)
SELECT station_code, calendar_day, count(*) AS overdue,
       count(*) FILTER (calendar_day = promised_date) AS newly_overdue
FROM days
GROUP BY ALL
