-- Each station's territory, by following shared postal codes until nothing new is reached.
WITH RECURSIVE served AS (
    SELECT station_id, dest_zip
    FROM packages JOIN routes USING (route_id) JOIN delivery_stations USING (station_id)
    WHERE dest_zip SIMILAR TO '[0-9]{5}'
    GROUP BY ALL
    HAVING count(*) >= 20
), reached AS (
    SELECT station_id, station_id AS other FROM delivery_stations
    UNION
    SELECT reached.station_id, far.station_id
    FROM reached
    JOIN served near ON near.station_id = other
    JOIN served far ON far.dest_zip = near.dest_zip
), members AS (
    SELECT station_id, min(other) AS territory_id FROM reached GROUP BY ALL
), codes AS (
    SELECT territory_id, count(DISTINCT dest_zip) AS territory_zips
    FROM members LEFT JOIN served USING (station_id)
    GROUP BY ALL
)
SELECT station_id, territory_id, count(*) OVER territory AS territory_stations,
       (sum(daily_capacity) OVER territory)::BIGINT AS territory_capacity, territory_zips
FROM members JOIN delivery_stations USING (station_id) JOIN codes USING (territory_id)
WINDOW territory AS (PARTITION BY territory_id)
