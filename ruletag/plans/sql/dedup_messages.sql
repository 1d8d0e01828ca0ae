-- One row per row_key: the copy with the smallest the_date, then file_no (NULL last).
SELECT row_key, mobile_id, event_time, app_name, suspected_app_name, msg, main_call_no,
       abnormal_label, hashcode, the_date, file_no
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY row_key ORDER BY the_date ASC NULLS LAST, file_no ASC NULLS LAST) AS rn
    FROM inbox_messages
) WHERE rn = 1
