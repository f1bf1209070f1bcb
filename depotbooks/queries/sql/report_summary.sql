-- The rebuilt Summary under its business headings.
-- uses: monthly_summary
SELECT book_id AS "Book", s.month AS "Period", month_label AS "Month", coalesce(s.revenue, 0) AS "Revenue",
    s.units AS "Units", s.invoices AS "Invoices", coalesce(avg_invoice, 0) AS "Avg Invoice",
    coalesce(s.north, 0) AS "North", coalesce(s.south, 0) AS "South", coalesce(s.central, 0) AS "Central",
    top_rep AS "Top Rep"
FROM monthly_summary s
