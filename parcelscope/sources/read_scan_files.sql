-- The outcome of each scanner line, and the attempt on it if it can be read.
WITH matched AS (
    SELECT line_id,
           line_text SIMILAR TO '(?:(?:"(?:[^"]|"")*"|[^",]*),){5}(?:"(?:[^"]|"")*"|[^",]*)'
               AS whole,
           [if(raw ^@ '"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM scan_lines
    WHERE line_text NOT IN (
        '', 'attempt_id,package_id,attempt_number,attempt_time,status,failure_reason')
), judged AS (
    SELECT line_id, cells,
           [try_cast(cell AS BIGINT) FOR cell IN cells[1:3] IF cell SIMILAR TO '-?[0-9]+']
               AS numbers,
           CASE WHEN NOT whole THEN 'malformed'
                WHEN list_count(numbers) = 3 THEN 'ok' ELSE 'bad_number' END AS outcome
    FROM matched
), attempts AS (
    SELECT line_id, numbers[1] AS attempt_id, numbers[2] AS package_id,
           numbers[3] AS attempt_number, cells[4] AS attempt_time, cells[5] AS status,
           nullif(cells[6], '') AS failure_reason
    FROM judged
    WHERE outcome = 'ok'
)
SELECT * EXCLUDE (cells, numbers) REPLACE (
    CASE WHEN attempt_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
          AND attempt_time >= '0001'
         THEN try_cast(attempt_time AS TIMESTAMP) END AS attempt_time)
FROM judged LEFT JOIN attempts USING (line_id)
