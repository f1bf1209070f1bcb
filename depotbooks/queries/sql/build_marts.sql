-- The summary of the books that pass every check, with the size of each month's fact.
-- uses: dq_gate
SELECT *
FROM monthly_summary
JOIN (SELECT book_id, month, count(*) AS fact_rows FROM fact_sales_lines GROUP BY book_id, month) USING (book_id, month)
WHERE book_id IN (SELECT book_id FROM dq_gate WHERE book_passed)
