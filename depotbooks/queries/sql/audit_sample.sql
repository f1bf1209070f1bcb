-- Each month's five real lines with the smallest fingerprints.
-- uses: priced_lines
SELECT book_id, month, (row_number() OVER (PARTITION BY book_id, month ORDER BY line_key))::INT AS draw,
    count(*) OVER (PARTITION BY book_id, month) AS population,
    line_key, source, source_row, invoice, product_code, qty, unit_price
FROM priced_lines
WHERE NOT is_repeat_paste
QUALIFY draw <= 5
