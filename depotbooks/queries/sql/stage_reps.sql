-- The rep lists under the marts' column names.
SELECT book_id, source_row, rep_code, name AS rep_name, region FROM rep_rows
