-- Each book's Summary rebuilt.
-- uses: monthly_totals region_pivot revenue_by_rep
SELECT t.*, north, south, central, rep_name AS top_rep
FROM monthly_totals t
JOIN region_pivot USING (book_id, month)
LEFT JOIN (FROM revenue_by_rep WHERE place = 1) USING (book_id, month)
