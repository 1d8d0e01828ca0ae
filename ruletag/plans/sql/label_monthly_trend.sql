-- Monthly rows per label with empty months filled and a three-month rolling total.
WITH r AS (
    SELECT substr(the_date, 1, 7) AS month,
           unnest(list_distinct(string_split(rule_hit, ','))) AS label
    FROM tagged_history
),
m AS (
    SELECT label, CAST(try_strptime(month || '-01', '%Y-%m-%d') AS DATE) AS m, count(*) AS rows
    FROM r GROUP BY label, month
),
valid AS (SELECT * FROM m WHERE m IS NOT NULL),
span AS (SELECT label, min(m) AS lo, max(m) AS hi FROM valid GROUP BY label),
cal AS (
    SELECT label, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span
)
SELECT cal.label, strftime(cal.m, '%Y-%m') AS month, coalesce(valid.rows, 0) AS rows,
       sum(coalesce(valid.rows, 0)) OVER (
           PARTITION BY cal.label ORDER BY cal.m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3
FROM cal LEFT JOIN valid ON cal.label = valid.label AND cal.m = valid.m
