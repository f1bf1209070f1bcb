-- Every flagged line with the latest price that had started by its sale date and was not overridden that day.
-- uses: flag_repeats price_windows
SELECT l.*, p.source_row AS price_row, p.effective_from, p.product_name, p.category, p.unit_price,
    (l.qty::DECIMAL(21,0) * p.unit_price)::DECIMAL(21,2) AS revenue
FROM flag_repeats l
ASOF LEFT JOIN (FROM price_windows WHERE effective_to IS DISTINCT FROM effective_from) p
    ON l.book_id = p.book_id AND l.product_code = p.product_code AND l.sale_date >= p.effective_from
