-- Per (pt, member id): history rows in its look-back months and their distinct labels.
WITH pairs AS (
    SELECT DISTINCT pt, mobile_id FROM cohort_ids WHERE mobile_id IS NOT NULL AND mobile_id <> ''
),
mem AS (
    SELECT pt, mobile_id, CAST(try_strptime(back_date, '%Y-%m-%d') AS DATE) AS b
    FROM cohort_ids
    WHERE mobile_id IS NOT NULL AND mobile_id <> '' AND try_strptime(back_date, '%Y-%m-%d') IS NOT NULL
),
h AS (SELECT *, row_number() OVER () AS hid FROM tagged_history),
kept AS (
    SELECT DISTINCT m.pt, m.mobile_id, h.hid, h.rule_hit
    FROM h JOIN mem m ON m.mobile_id = h.mobile_id
     AND strftime(m.b - INTERVAL 220 DAY, '%Y-%m') < substr(h.the_date, 1, 7)
     AND substr(h.the_date, 1, 7) <= strftime(m.b, '%Y-%m')
),
agg AS (SELECT pt, mobile_id, count(*) AS rows FROM kept GROUP BY pt, mobile_id),
lab AS (
    SELECT pt, mobile_id, count(DISTINCT label) AS labels
    FROM (SELECT pt, mobile_id, unnest(string_split(rule_hit, ',')) AS label FROM kept)
    GROUP BY pt, mobile_id
)
SELECT p.pt, p.mobile_id, coalesce(agg.rows, 0) AS rows, coalesce(lab.labels, 0) AS labels
FROM pairs p
LEFT JOIN agg ON agg.pt = p.pt AND agg.mobile_id = p.mobile_id
LEFT JOIN lab ON lab.pt = p.pt AND lab.mobile_id = p.mobile_id
