-- The monthly summary with the number of rows pasted.
-- uses: monthly_summary
SELECT *
FROM monthly_summary
JOIN (SELECT book_id, month, count(*) AS pasted FROM pasted_lines GROUP BY book_id, month) USING (book_id, month)
