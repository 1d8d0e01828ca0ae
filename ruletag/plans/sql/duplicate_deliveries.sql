-- row_keys seen more than once: copies, distinct versions, batches and dates.
WITH versions AS (
    SELECT row_key, mobile_id, event_time, app_name, suspected_app_name, msg, main_call_no,
           abnormal_label, hashcode, the_date, file_no, count(*) AS n
    FROM inbox_messages
    GROUP BY row_key, mobile_id, event_time, app_name, suspected_app_name, msg, main_call_no,
             abnormal_label, hashcode, the_date, file_no
)
SELECT row_key, sum(n) AS copies, count(*) AS versions,
       count(DISTINCT file_no) AS batches, count(DISTINCT the_date) AS dates
FROM versions
GROUP BY row_key
HAVING sum(n) > 1
