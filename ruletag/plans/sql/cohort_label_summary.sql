-- Per cohort batch and label: members reached and delivered rows.
WITH mem AS (
    SELECT pt, mobile_id, CAST(try_strptime(back_date, '%Y-%m-%d') AS DATE) AS b
    FROM cohort_ids
    WHERE mobile_id IS NOT NULL AND mobile_id <> '' AND try_strptime(back_date, '%Y-%m-%d') IS NOT NULL
),
h AS (SELECT *, row_number() OVER () AS hid FROM tagged_history),
kept AS (
    SELECT DISTINCT m.pt, h.hid, h.mobile_id, h.rule_hit
    FROM h JOIN mem m ON m.mobile_id = h.mobile_id
     AND strftime(m.b - INTERVAL 220 DAY, '%Y-%m') < substr(h.the_date, 1, 7)
     AND substr(h.the_date, 1, 7) <= strftime(m.b, '%Y-%m')
)
SELECT pt, label, count(DISTINCT mobile_id) AS members, count(*) AS rows
FROM (SELECT pt, hid, mobile_id, unnest(list_distinct(string_split(rule_hit, ','))) AS label FROM kept)
GROUP BY pt, label
