-- Messages whose reviewers gave at least two different normalised label sets.
WITH r AS (
    SELECT row_key, reviewer,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(true_labels, ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS s
    FROM review_verdicts
    WHERE true_labels IS NOT NULL
)
SELECT row_key, count(*) AS reviews, count(DISTINCT reviewer) AS reviewers, count(DISTINCT s) AS label_sets
FROM r
GROUP BY row_key
HAVING count(*) >= 2 AND count(DISTINCT s) >= 2
