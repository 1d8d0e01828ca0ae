-- Result rows present more than once.
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, file_no, count(*) AS copies
FROM tagged_history
GROUP BY mobile_id, time_slot, date_slot, rule_hit, the_date, file_no
HAVING count(*) > 1
