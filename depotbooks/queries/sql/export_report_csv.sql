-- The Summary and Checks as they come back from CSV.
-- uses: report_checks
SELECT book_id, month, s.month_label, coalesce(revenue, 0) AS revenue, units, invoices,
    coalesce(avg_invoice, 0) AS avg_invoice, coalesce(north, 0) AS north, coalesce(south, 0) AS south,
    coalesce(central, 0) AS central, if(top_rep LIKE '=%', '''' || top_rep, nullif(top_rep, '')) AS top_rep, status, why
FROM monthly_summary s
LEFT JOIN report_checks USING (book_id, month)
