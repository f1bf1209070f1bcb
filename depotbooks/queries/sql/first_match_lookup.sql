-- Every pasted line with the price and region of the uppermost rows that have its codes.
SELECT l.book_id, l.month, l.source_row, l.product_code, l.rep_code, l.qty, p.unit_price,
    (l.qty::DECIMAL(21,0) * p.unit_price)::DECIMAL(21,2) AS revenue, r.region
FROM pasted_lines l
LEFT JOIN (FROM price_rows QUALIFY source_row = min(source_row) OVER (PARTITION BY book_id, code)) p
    ON p.book_id = l.book_id AND p.code = l.product_code
LEFT JOIN (FROM rep_rows QUALIFY source_row = min(source_row) OVER (PARTITION BY book_id, rep_code)) r
    ON r.book_id = l.book_id AND r.rep_code = l.rep_code
