-- Every pasted line with its fingerprint, and whether a row above it in its month has the same.
SELECT *, row_number() OVER (PARTITION BY book_id, month, line_key ORDER BY source_row) > 1 AS is_repeat_paste
FROM (
    SELECT *, md5(concat_ws('|', invoice, product_code, qty, sale_date, customer, rep_code)) AS line_key
    FROM pasted_lines
)
