-- Level-2 rules with parent, parent label, the earlier rules opening the gate.
WITH u AS (SELECT * FROM rule_catalog WHERE is_active = 1 AND rule_level IN (1, 2)),
l2 AS (
    SELECT r.id, r.rule_id, r.upper_id, p.class_label_en AS parent_label,
           p.rule_level AS parent_level, p.id AS parent_num
    FROM u r LEFT JOIN u p ON p.rule_id = r.upper_id
    WHERE r.rule_level = 2
),
gates AS (
    SELECT l2.rule_id, list_sort(list(g.rule_id)) AS gate_rule_ids
    FROM l2 JOIN u g ON g.class_label_en = l2.parent_label
     AND (g.rule_level = 1 OR (g.rule_level = 2 AND g.id < l2.id))
    GROUP BY l2.rule_id
)
SELECT l2.rule_id, l2.upper_id, l2.parent_label,
       coalesce(gates.gate_rule_ids, CAST([] AS VARCHAR[])) AS gate_rule_ids,
       coalesce(l2.parent_level = 2 AND l2.parent_num > l2.id, false) AS parent_later
FROM l2 LEFT JOIN gates ON gates.rule_id = l2.rule_id
