-- Labels the rules in use can emit against the label code map.
WITH e AS (
    SELECT DISTINCT unnest(string_split(class_label_en, ',')) AS label
    FROM rule_catalog WHERE is_active = 1 AND rule_level IN (1, 2)
)
SELECT coalesce(e.label, c.label) AS label, e.label IS NOT NULL AS emitted,
       c.label IS NOT NULL AS mapped, c.code
FROM e FULL OUTER JOIN label_codes c ON e.label = c.label
