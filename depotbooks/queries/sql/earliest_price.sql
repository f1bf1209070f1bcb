-- Each product's earliest-dated price.
SELECT book_id, code AS product_code, unit_price AS legacy_price, effective_from, source_row
FROM price_rows
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id, code ORDER BY effective_from, source_row) = 1
