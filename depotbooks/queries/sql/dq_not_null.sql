-- Every null in a column that must be filled.
-- uses: monthly_summary
SELECT book_id, 'stg_sales_lines.line_key' AS target, month, source_row FROM flag_repeats WHERE line_key IS NULL
UNION ALL SELECT book_id, 'stg_sales_lines.product_code', month, source_row FROM flag_repeats WHERE product_code IS NULL
UNION ALL SELECT book_id, 'stg_products.unit_price', NULL, source_row FROM price_rows WHERE unit_price IS NULL
UNION ALL SELECT book_id, 'stg_reps.rep_code', NULL, source_row FROM rep_rows WHERE rep_code IS NULL
UNION ALL SELECT book_id, 'fct_sales_lines.line_key', month, source_row FROM fact_sales_lines WHERE line_key IS NULL
UNION ALL SELECT book_id, 'fct_sales_lines.unit_price', month, source_row FROM fact_sales_lines WHERE unit_price IS NULL
UNION ALL SELECT book_id, 'fct_sales_lines.region', month, source_row FROM fact_sales_lines WHERE region IS NULL
UNION ALL SELECT book_id, 'mart_monthly_summary.month', month, NULL FROM monthly_summary WHERE month IS NULL
