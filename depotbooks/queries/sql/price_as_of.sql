-- Every pasted line's price in force.
-- uses: priced_lines
SELECT book_id, month, source_row, product_code, sale_date, price_row, effective_from, unit_price FROM priced_lines
