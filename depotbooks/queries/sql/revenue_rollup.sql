-- Revenue by month, region and category, with subtotals.
-- uses: fact_sales_lines
SELECT ['category', 'region', 'month', 'all'][1 + grouping(month) + grouping(region) + grouping(category)] AS level,
    month, region, category, count(*) AS lines, sum(qty)::BIGINT AS units, sum(revenue)::DECIMAL(31,2) AS revenue,
    count(DISTINCT (book_id, invoice)) FILTER (invoice IS NOT NULL) AS invoices
FROM fact_sales_lines
GROUP BY ROLLUP (month, region, category)
HAVING count(*) > 0
