-- The mean of each station's rounded weekly growth figures, fastest first.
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
SELECT station_code, round(avg(growth_pct)::DECIMAL(38, 10), 2)::DOUBLE AS avg_wow_growth_pct
FROM (SELECT *, round((100 * (total / previous - 1))::DECIMAL(38, 10), 2) AS growth_pct FROM weeks)
WHERE previous NOTNULL
GROUP BY station_id, station_code
ORDER BY avg_wow_growth_pct DESC, station_code
