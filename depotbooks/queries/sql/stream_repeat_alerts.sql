-- The lines that were pasted more than once.
-- uses: flag_repeats
SELECT book_id, month, line_key, count(*) AS copies, min(source_row) AS first_row, max(source_row) AS last_row
FROM flag_repeats
GROUP BY book_id, month, line_key
HAVING count(*) > 1
