-- Each month's label, revenue, units, invoices and average invoice, the last worked out in whole cents.
-- uses: fact_sales_lines
SELECT *, (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + invoices) // nullif(2 * invoices, 0))::DECIMAL(31,0)
    * 0.01)::DECIMAL(31,2) AS avg_invoice
FROM (
    SELECT book_id, month, strftime((month || '-01')::DATE, '%b %Y') AS month_label,
        sum(revenue)::DECIMAL(31,2) AS revenue, sum(qty)::BIGINT AS units, count(DISTINCT invoice) AS invoices
    FROM fact_sales_lines
    GROUP BY book_id, month
)
