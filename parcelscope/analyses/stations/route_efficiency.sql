-- Load, pace, overrun and success of every route.
WITH scored AS (
    SELECT route_id, station_id, count(DISTINCT package_id) AS packages,
           CASE WHEN actual_duration_min > 0
                THEN 60 * planned_stops / actual_duration_min END AS stops_per_hour,
           CASE WHEN actual_duration_min > 0 AND planned_duration_min > 0
                THEN 100 * (actual_duration_min - planned_duration_min) / planned_duration_min
           END AS overrun_pct,
           100 * avg((status = 'delivered')::INT) FILTER (attempt_number = 1) AS success_pct
    FROM routes
    LEFT JOIN packages USING (route_id)
    LEFT JOIN delivery_attempts USING (package_id)
    GROUP BY ALL
)
SELECT * EXCLUDE success_pct,
       CASE WHEN overrun_pct NOTNULL THEN 100 * cume_dist() OVER peers END AS overrun_percentile,
       success_pct
FROM scored
WINDOW peers AS (PARTITION BY station_id, overrun_pct ISNULL ORDER BY overrun_pct)
