-- The 20 recipients with most rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, mobile_id) AS INTEGER) AS rank,
       mobile_id, rows,
       rows / (SELECT count(*) FROM inbox_messages) AS share
FROM (
    SELECT mobile_id, count(*) AS rows
    FROM inbox_messages WHERE mobile_id IS NOT NULL GROUP BY mobile_id
)
ORDER BY rows DESC, mobile_id
LIMIT 20
