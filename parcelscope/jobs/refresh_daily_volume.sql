-- Each station day's volume before and after the feeds, by two full counts.
WITH route_winners AS (
    SELECT DISTINCT ON (route_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN route_date SIMILAR TO '\d{4}-\d\d-\d\d' AND route_date >= '0001'
             THEN try_cast(route_date AS DATE) END AS route_date)
    FROM route_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), new_routes AS (
    SELECT * FROM routes ANTI JOIN route_winners USING (route_id)
    UNION ALL SELECT * EXCLUDE record_id FROM route_winners
), package_winners AS (
    SELECT DISTINCT ON (package_id) * EXCLUDE logged_at REPLACE (
        CASE WHEN promised_date SIMILAR TO '\d{4}-\d\d-\d\d' AND promised_date >= '0001'
             THEN try_cast(promised_date AS DATE) END AS promised_date)
    FROM package_feed
    WHERE COLUMNS(*) NOTNULL
    ORDER BY record_id DESC
), new_packages AS (
    SELECT * FROM packages ANTI JOIN package_winners USING (package_id)
    UNION ALL SELECT * EXCLUDE record_id FROM package_winners
), booked AS (
    SELECT station_id, route_date, false AS updated FROM packages JOIN routes USING (route_id)
    UNION ALL
    SELECT station_id, route_date, true FROM new_packages JOIN new_routes USING (route_id)
)
SELECT station_id, route_date, count(*) FILTER (NOT updated) AS packages_before,
       count(*) FILTER (updated) AS packages_after
FROM booked
WHERE route_date NOTNULL
GROUP BY ALL
