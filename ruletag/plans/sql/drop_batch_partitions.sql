-- The result table after dropping batch 'b1': every other row.
SELECT * FROM tagged_history WHERE file_no <> 'b1'
