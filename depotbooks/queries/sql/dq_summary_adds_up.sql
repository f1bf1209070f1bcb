-- The months whose summary disagrees with its lines or with its own regions.
-- uses: monthly_summary
SELECT book_id, month, s.revenue, sum(f.revenue)::DECIMAL(31,2) AS line_revenue, units, sum(qty)::BIGINT AS line_units,
    (north + south + central)::DECIMAL(31,2) AS region_total
FROM monthly_summary s
JOIN fact_sales_lines f USING (book_id, month)
GROUP BY book_id, month, s.revenue, units, region_total
HAVING s.revenue <> line_revenue OR units <> line_units OR region_total <> s.revenue
