-- The products whose price rows are out of order, share a date or are blank.
SELECT book_id, code AS product_code, count(*) AS versions,
    count(*) FILTER (effective_from < latest_so_far) AS out_of_order,
    count(DISTINCT effective_from) FILTER (same_day > 1) AS shared_dates,
    count(*) FILTER (unit_price IS NULL) AS blank_prices,
    first(unit_price ORDER BY source_row) AS first_row_price,
    first(unit_price ORDER BY effective_from, source_row) AS legacy_price
FROM (
    SELECT *, max(effective_from) OVER (PARTITION BY book_id, code ORDER BY source_row) AS latest_so_far,
        count(*) OVER (PARTITION BY book_id, code, effective_from) AS same_day
    FROM price_rows
    WHERE code IS NOT NULL
)
GROUP BY book_id, code
HAVING out_of_order > 0 OR shared_dates > 0 OR blank_prices > 0
