-- The correlation of the stations' ranks by utilization and by failure.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), recent AS (
    SELECT station_id, station_code, daily_capacity,
           list_avg(max_by(volume, route_date, 6)) AS load,
           100 * load / nullif(daily_capacity, 0) AS utilization
    FROM days
    GROUP BY station_id, station_code, daily_capacity
), tries AS (
    SELECT station_id, count(*) AS firsts, 100 * avg((status = 'delivered')::INT) AS success
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    WHERE attempt_number = 1
    GROUP BY ALL
), established AS (
    SELECT station_id FROM days
    GROUP BY ALL
    HAVING count(DISTINCT strftime(route_date, '%Y-%W')) > 1
), ranks AS (
    SELECT rank() OVER (ORDER BY round(utilization::DECIMAL(38, 10), 1) DESC) AS x,
           rank() OVER (ORDER BY round(success::DECIMAL(38, 10), 2)) AS y
    FROM recent JOIN tries USING (station_id) JOIN established USING (station_id)
)
SELECT count(*) AS stations,
       CASE WHEN max(x) > 1 AND max(y) > 1
            THEN round(corr(x, y)::DECIMAL(38, 10), 4)::DOUBLE END AS rank_correlation
FROM ranks
