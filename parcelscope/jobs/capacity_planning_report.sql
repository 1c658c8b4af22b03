-- Stations, capacity and current volume per outlook.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), weeks AS (
    SELECT station_id, station_code, strftime(route_date, '%Y-%W') AS year_week,
           sum(volume)::BIGINT AS total,
           lag(total) OVER (PARTITION BY station_id ORDER BY year_week) AS previous
    FROM days
    GROUP BY station_id, station_code, year_week
), recent AS (
    SELECT station_id, station_code, daily_capacity,
           list_avg(max_by(volume, route_date, 6)) AS load,
           100 * load / nullif(daily_capacity, 0) AS utilization
    FROM days
    GROUP BY station_id, station_code, daily_capacity
), trends AS (
    SELECT station_id, avg(total / previous - 1) AS growth FROM weeks GROUP BY ALL
)
SELECT CASE WHEN growth ISNULL THEN 'too_new' WHEN load >= daily_capacity THEN 'full'
            WHEN growth <= 1e-12 THEN 'no_breach' ELSE 'filling' END AS outlook,
       count(*) AS stations, sum(daily_capacity)::BIGINT AS total_capacity,
       sum(load) AS total_current_daily
FROM recent JOIN trends USING (station_id)
GROUP BY ALL
