-- Each price row with the start of the next one.
SELECT book_id, source_row, code AS product_code, name AS product_name, category, unit_price, effective_from,
    lead(effective_from) OVER (PARTITION BY book_id, code ORDER BY effective_from, source_row) AS effective_to
FROM price_rows
