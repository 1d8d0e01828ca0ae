-- History of cohort 'c1' within each member's look-back months, delivered as batch 'c1'.
WITH mem AS (
    SELECT mobile_id, CAST(try_strptime(back_date, '%Y-%m-%d') AS DATE) AS b
    FROM cohort_ids
    WHERE mobile_id IS NOT NULL AND mobile_id <> ''
      AND try_strptime(back_date, '%Y-%m-%d') IS NOT NULL
      AND regexp_matches(pt, 'c1')
)
SELECT h.mobile_id, h.time_slot, h.date_slot, h.rule_hit, h.the_date, 'c1' AS file_no
FROM tagged_history h
WHERE EXISTS (
    SELECT 1 FROM mem
    WHERE mem.mobile_id = h.mobile_id
      AND strftime(mem.b - INTERVAL 220 DAY, '%Y-%m') < substr(h.the_date, 1, 7)
      AND substr(h.the_date, 1, 7) <= strftime(mem.b, '%Y-%m')
)
