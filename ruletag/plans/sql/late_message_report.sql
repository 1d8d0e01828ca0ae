-- Rows per partition day and lag in days between partition day and receive day.
WITH t AS (
    SELECT CASE WHEN regexp_full_match(the_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(the_date, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(substr(event_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) END AS e
    FROM inbox_messages
)
SELECT d AS the_date, CAST(d - e AS INTEGER) AS lag_days, count(*) AS rows
FROM t
WHERE d IS NOT NULL AND e IS NOT NULL AND d <> e
GROUP BY d, e
