-- Monthly revenue per rep name, with its place.
-- uses: fact_sales_lines
SELECT * EXCLUDE (competes), CASE WHEN competes THEN
    row_number() OVER (PARTITION BY book_id, month, competes ORDER BY rep_revenue DESC, rep_name) END::INT AS place
FROM (
    SELECT book_id, month, rep_name, sum(revenue)::DECIMAL(31,2) AS rep_revenue, count(*) AS lines,
        rep_name IS NOT NULL AND count(revenue) > 0 AS competes
    FROM fact_sales_lines
    GROUP BY book_id, month, rep_name
)
