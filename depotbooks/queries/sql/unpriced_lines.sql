-- The real lines without a price in force, per product and reason.
-- uses: priced_lines earliest_price
SELECT book_id, product_code,
    CASE WHEN l.product_code IS NULL THEN 'no_code' WHEN e.source_row IS NULL THEN 'unknown_code'
        WHEN e.effective_from > sale_date THEN 'before_first_price' ELSE 'blank_price' END AS reason,
    count(*) AS lines, sum(qty)::BIGINT AS units, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM priced_lines l
LEFT JOIN earliest_price e USING (book_id, product_code)
WHERE NOT is_repeat_paste AND unit_price IS NULL
GROUP BY ALL
