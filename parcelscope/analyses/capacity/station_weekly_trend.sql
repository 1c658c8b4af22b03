-- Each station's weekly volume with its growth and four-week moving average.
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
)
SELECT station_code, year_week, total AS packages, previous AS previous_packages,
       round((100 * (total / previous - 1))::DECIMAL(38, 10), 2)::DOUBLE AS wow_growth_pct,
       avg(total) OVER (PARTITION BY station_id ORDER BY year_week ROWS 3 PRECEDING) AS moving_avg
FROM weeks
