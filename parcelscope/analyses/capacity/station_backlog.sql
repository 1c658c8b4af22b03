-- The backlog after each operating day, carried forward one day at a time.
WITH RECURSIVE days AS (
    SELECT station_id, station_code, daily_capacity, route_date, count(*) AS volume
    FROM packages
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE route_date NOTNULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY route_date) AS n FROM days
), carried AS (
    SELECT DISTINCT station_id, 0::BIGINT AS n, 0::BIGINT AS backlog FROM days
    UNION ALL
    SELECT today.station_id, today.n, greatest(backlog + volume - greatest(daily_capacity, 0), 0)
    FROM carried JOIN numbered today
      ON today.station_id = carried.station_id AND today.n = carried.n + 1
)
SELECT station_code, route_date, volume AS packages, backlog,
       CASE WHEN daily_capacity > 0 THEN backlog / daily_capacity END AS backlog_days
FROM numbered JOIN carried USING (station_id, n)
