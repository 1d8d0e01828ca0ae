-- Earliest look-back start and latest reference date of cohort pattern 'c1'.
SELECT CAST(min(CAST(try_strptime(back_date, '%Y-%m-%d') AS DATE) - INTERVAL 220 DAY) AS DATE) AS start_date,
       max(CAST(try_strptime(back_date, '%Y-%m-%d') AS DATE)) AS end_date
FROM cohort_ids
WHERE mobile_id IS NOT NULL AND mobile_id <> ''
  AND try_strptime(back_date, '%Y-%m-%d') IS NOT NULL
  AND regexp_matches(pt, 'c1')
