-- The lines whose product or rep is not in the book's lists.
SELECT book_id, 'stg_sales_lines.product_code' AS target, month, source_row, product_code AS value
FROM pasted_lines l
WHERE product_code IS NOT NULL AND NOT EXISTS (FROM price_rows p WHERE p.book_id = l.book_id AND p.code = l.product_code)
UNION ALL
SELECT book_id, 'stg_sales_lines.rep_code', month, source_row, rep_code
FROM pasted_lines l
WHERE rep_code IS NOT NULL AND NOT EXISTS (FROM rep_rows r WHERE r.book_id = l.book_id AND r.rep_code = l.rep_code)
