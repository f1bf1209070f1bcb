-- Every pasted line with each rep row that has its code.
SELECT book_id, month, l.source_row, rep_code, name AS rep_name, region
FROM pasted_lines l
LEFT JOIN rep_rows USING (book_id, rep_code)
