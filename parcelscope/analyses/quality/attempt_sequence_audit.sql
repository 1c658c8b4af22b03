-- Each package with each rule of attempt order that it breaks.
WITH dates AS (
    SELECT package_id,
           (min(attempt_time) FILTER (attempt_number = 1))::DATE AS first_date,
           (min(attempt_time) FILTER (attempt_number = 2))::DATE AS second_date,
           min(attempt_time) FILTER (status = 'delivered') AS delivered_at
    FROM delivery_attempts
    GROUP BY ALL
)
SELECT package_id, 'second_without_first' AS rule_name
FROM (
    SELECT package_id FROM delivery_attempts WHERE attempt_number = 2
    EXCEPT SELECT package_id FROM delivery_attempts WHERE attempt_number = 1
)
UNION
SELECT package_id, 'attempt_after_delivery'
FROM delivery_attempts JOIN dates USING (package_id) WHERE attempt_time > delivered_at
UNION
SELECT package_id, 'second_not_next_day' FROM dates WHERE second_date <> first_date + 1
UNION
SELECT package_id, 'first_off_route_date'
FROM dates JOIN packages USING (package_id) JOIN routes USING (route_id)
WHERE first_date <> route_date
