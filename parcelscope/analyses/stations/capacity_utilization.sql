-- Each station's mean and peak day against its capacity, fullest first.
WITH days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
)
SELECT station_code, daily_capacity,
       round(avg(volume)::DECIMAL(38, 10), 0)::DOUBLE AS avg_daily_pkgs,
       round(avg(utilization)::DECIMAL(38, 10), 1)::DOUBLE AS avg_utilization_pct,
       round(max_by(utilization, volume)::DECIMAL(38, 10), 1)::DOUBLE AS peak_utilization_pct
FROM (SELECT *, 100 * volume / nullif(daily_capacity, 0) AS utilization FROM days)
GROUP BY station_id, station_code, daily_capacity
ORDER BY avg_utilization_pct DESC NULLS LAST, station_code
