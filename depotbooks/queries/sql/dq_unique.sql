-- The values that a book has more than once in a column that must be unique.
-- uses: monthly_summary
SELECT *, count(*) AS occurrences
FROM (
    SELECT book_id, 'stg_reps.rep_code' AS target, rep_code AS value FROM rep_rows
    UNION ALL SELECT book_id, 'fct_sales_lines.line_key', line_key FROM fact_sales_lines
    UNION ALL SELECT book_id, 'mart_monthly_summary.month', month FROM monthly_summary
)
WHERE value IS NOT NULL
GROUP BY book_id, target, value
HAVING count(*) > 1
