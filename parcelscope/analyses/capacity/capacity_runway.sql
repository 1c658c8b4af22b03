-- Whole weeks until each station's recent volume compounds to its capacity.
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
SELECT station_code, daily_capacity,
       round(load::DECIMAL(38, 10), 0)::DOUBLE AS current_avg_daily,
       round(utilization::DECIMAL(38, 10), 1)::DOUBLE AS current_utilization_pct,
       round((100 * growth)::DECIMAL(38, 10), 2)::DOUBLE AS avg_weekly_growth_pct,
       CASE WHEN load >= daily_capacity THEN 0
            WHEN growth > 1e-12 THEN trunc((ln(daily_capacity) - ln(load)) / ln(1 + growth))
       END::BIGINT AS weeks_until_capacity
FROM recent JOIN trends USING (station_id)
WHERE growth NOTNULL
ORDER BY weeks_until_capacity NULLS FIRST, station_code
