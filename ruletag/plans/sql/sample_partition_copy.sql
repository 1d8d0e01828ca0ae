-- The rows of partition (2024-04-15, b1).
SELECT * FROM inbox_messages WHERE the_date = '2024-04-15' AND file_no = 'b1'
