-- Monthly revenue per region.
-- uses: fact_sales_lines
SELECT book_id, month,
    (sum(revenue) FILTER (region = 'North'))::DECIMAL(31,2) AS north,
    (sum(revenue) FILTER (region = 'South'))::DECIMAL(31,2) AS south,
    (sum(revenue) FILTER (region = 'Central'))::DECIMAL(31,2) AS central,
    (sum(revenue) FILTER (region NOT IN ('North', 'South', 'Central')))::DECIMAL(31,2) AS unlisted,
    (sum(revenue) FILTER (region IS NULL))::DECIMAL(31,2) AS no_region
FROM fact_sales_lines
GROUP BY book_id, month
