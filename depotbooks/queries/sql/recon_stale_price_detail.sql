-- What was sold while a price other than the earliest was in force.
-- uses: fact_sales_lines earliest_price
SELECT *, (qty * (unit_price - legacy_price))::DECIMAL(31,2) AS revenue_effect,
    concat(product_code, ' ', product_name, ': ', qty, ' sold at ', legacy_price, ' instead of ', unit_price) AS evidence
FROM (
    SELECT book_id, month, product_code, product_name, unit_price, legacy_price, sum(qty)::BIGINT AS qty
    FROM fact_sales_lines
    JOIN earliest_price USING (book_id, product_code)
    WHERE unit_price <> legacy_price
    GROUP BY ALL
)
