-- Each station's part in the weekly change of first-attempt success, by rate and by mix.
WITH cells AS (
    SELECT strftime(route_date, '%Y-%W') AS week, station_code, count(*) AS n,
           100 * avg((status = 'delivered')::INT) AS rate,
           dense_rank() OVER (ORDER BY week) AS place, n / sum(n) OVER (PARTITION BY week) AS share
    FROM delivery_attempts
    JOIN packages USING (package_id)
    JOIN routes USING (route_id)
    JOIN delivery_stations USING (station_id)
    WHERE attempt_number = 1 AND route_date NOTNULL
    GROUP BY week, station_code
), weeks AS (
    SELECT place, week, lag(sum(share * rate)) OVER (ORDER BY place) AS network_rate
    FROM cells
    GROUP BY place, week
)
SELECT weeks.week AS year_week, station_code, coalesce(new.n, 0) AS first_attempts,
       coalesce(old.n, 0) AS previous_attempts,
       coalesce(new.share * (new.rate - old.rate), 0) AS rate_points,
       (coalesce(new.share, 0) - coalesce(old.share, 0))
           * (coalesce(old.rate, new.rate) - network_rate) AS mix_points
FROM cells new
FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM cells) old USING (place, station_code)
JOIN weeks USING (place)
WHERE place > 1
