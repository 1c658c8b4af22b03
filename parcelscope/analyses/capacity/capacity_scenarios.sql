-- Each station's volume and required capacity for three growth rates and three horizons.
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
), rates AS (
    SELECT *, unnest([1, 2, 5])::BIGINT AS weekly_growth_pct FROM recent
)
SELECT station_code, weekly_growth_pct, weeks_ahead,
       load * (1 + weekly_growth_pct / 100) ** weeks_ahead AS projected_daily,
       utilization * projected_daily / load AS projected_utilization_pct,
       projected_daily / 0.9 AS required_capacity
FROM (SELECT *, unnest([4, 12, 52])::BIGINT AS weeks_ahead FROM rates)
