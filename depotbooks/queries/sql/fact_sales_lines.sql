-- Real lines with their price, once per matching rep row.
-- uses: priced_lines
SELECT book_id, line_key, month, sale_date, invoice, customer, product_code, product_name, category, qty, unit_price,
    revenue, rep_code, r.name AS rep_name, r.region, source, l.source_row
FROM priced_lines l
LEFT JOIN rep_rows r USING (book_id, rep_code)
WHERE NOT is_repeat_paste
