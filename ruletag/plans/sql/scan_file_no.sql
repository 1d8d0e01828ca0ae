-- Batch 'b1' across dates, without rows whose date is NULL or empty.
SELECT * FROM inbox_messages
WHERE file_no = 'b1' AND regexp_matches(the_date, '[^\n]')
