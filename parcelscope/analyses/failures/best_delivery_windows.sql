-- The three successive hours with the lowest failure rate, per zone type and day type.
WITH tries AS (
    SELECT zone_type, if(isodow(attempt_time) <= 5, 'weekday', 'weekend') AS day_type,
           hour(attempt_time) AS hour_of_day, (status = 'failed')::INT AS failed,
           100 * avg(failed) OVER (PARTITION BY zone_type, day_type) AS day_rate
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE attempt_number = 1 AND attempt_time NOTNULL
)
SELECT zone_type, day_type, start_hour, start_hour + 3 AS end_hour, count(*) AS first_attempts,
       100 * sum(failed) / first_attempts AS failure_rate_pct,
       any_value(day_rate) - failure_rate_pct AS gain_points
FROM (SELECT *, hour_of_day - unnest([0, 1, 2]) AS start_hour FROM tries)
GROUP BY zone_type, day_type, start_hour
HAVING first_attempts >= 100 AND count(DISTINCT hour_of_day) = 3
QUALIFY row_number() OVER (
    PARTITION BY zone_type, day_type ORDER BY failure_rate_pct, start_hour) = 1
