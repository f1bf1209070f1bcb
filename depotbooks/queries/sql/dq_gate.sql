-- Every book's failures in each of the sixteen checks.
-- uses: dq_not_null dq_unique dq_relationships dq_accepted_values dq_line_accounting dq_summary_adds_up
WITH violations AS (
    SELECT book_id, 'not_null' AS test, target FROM dq_not_null
    UNION ALL SELECT book_id, 'unique', target FROM dq_unique
    UNION ALL SELECT book_id, 'relationships', target FROM dq_relationships
    UNION ALL SELECT book_id, 'accepted_values', target FROM dq_accepted_values
    UNION ALL SELECT book_id, 'line_accounting', 'fct_sales_lines' FROM dq_line_accounting
    UNION ALL SELECT book_id, 'summary_adds_up', 'mart_monthly_summary' FROM dq_summary_adds_up
), named_checks AS (
    SELECT book_id, unnest([
        'not_null stg_sales_lines.line_key', 'not_null stg_sales_lines.product_code',
        'not_null stg_products.unit_price', 'not_null stg_reps.rep_code', 'not_null fct_sales_lines.line_key',
        'not_null fct_sales_lines.unit_price', 'not_null fct_sales_lines.region', 'not_null mart_monthly_summary.month',
        'unique stg_reps.rep_code', 'unique fct_sales_lines.line_key', 'unique mart_monthly_summary.month',
        'relationships stg_sales_lines.product_code', 'relationships stg_sales_lines.rep_code',
        'accepted_values stg_reps.region', 'line_accounting fct_sales_lines', 'summary_adds_up mart_monthly_summary'
    ]) AS name
    FROM (SELECT book_id FROM pasted_lines UNION SELECT book_id FROM price_rows UNION SELECT book_id FROM rep_rows)
)
SELECT book_id, test, target, coalesce(found, 0) AS failures, count(found) OVER (PARTITION BY book_id) = 0 AS book_passed
FROM (SELECT book_id, split_part(name, ' ', 1) AS test, split_part(name, ' ', 2) AS target FROM named_checks)
LEFT JOIN (SELECT *, count(*) AS found FROM violations GROUP BY book_id, test, target) USING (book_id, test, target)
