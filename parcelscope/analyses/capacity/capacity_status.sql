-- Each station's recent utilization, and whether it is over capacity, hot or fine.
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
)
SELECT station_code, round(utilization::DECIMAL(38, 10), 1)::DOUBLE AS current_utilization_pct,
       CASE WHEN load >= daily_capacity THEN 'over'
            WHEN utilization::DECIMAL(38, 10) > 90 THEN 'hot' ELSE 'ok' END AS status
FROM recent
