-- The monthly Summary of all books together.
-- uses: fact_sales_lines
WITH totals AS (
    SELECT month, count(DISTINCT book_id) AS books, sum(f.revenue)::DECIMAL(31,2) AS revenue, sum(qty)::BIGINT AS units,
        count(DISTINCT (book_id, invoice)) FILTER (invoice IS NOT NULL) AS invoices,
        (sum(f.revenue) FILTER (region = 'North'))::DECIMAL(31,2) AS north,
        (sum(f.revenue) FILTER (region = 'South'))::DECIMAL(31,2) AS south,
        (sum(f.revenue) FILTER (region = 'Central'))::DECIMAL(31,2) AS central
    FROM fact_sales_lines f
    GROUP BY month
), best AS (
    SELECT month, book_id AS top_book_id, rep_name AS top_rep
    FROM fact_sales_lines
    WHERE rep_name IS NOT NULL AND revenue IS NOT NULL
    GROUP BY month, book_id, rep_name
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(revenue) DESC, book_id, rep_name) = 1
)
SELECT month, books, revenue, units, invoices,
    (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + invoices) // nullif(2 * invoices, 0))::DECIMAL(31,0)
        * 0.01)::DECIMAL(31,2) AS avg_invoice,
    north, south, central, top_book_id, top_rep,
    (sum(coalesce(revenue, 0)) OVER (PARTITION BY month[:4] ORDER BY month))::DECIMAL(31,2) AS year_to_date,
    (revenue - earlier_revenue)::DECIMAL(31,2) AS change
FROM totals
LEFT JOIN best USING (month)
LEFT JOIN (
    SELECT strftime((month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS month, revenue AS earlier_revenue FROM totals
) USING (month)
