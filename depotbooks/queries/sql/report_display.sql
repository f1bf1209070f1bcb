-- The rebuilt Summary as display text.
-- uses: monthly_summary
SELECT book_id, month, (row_number() OVER (PARTITION BY book_id ORDER BY month))::INT AS report_row, month_label,
    format('{:,.2f}', coalesce(revenue, 0)) AS revenue, format('{:,}', units) AS units,
    format('{:,}', invoices) AS invoices, format('{:,.2f}', coalesce(avg_invoice, 0)) AS avg_invoice,
    format('{:,.2f}', coalesce(north, 0)) AS north, format('{:,.2f}', coalesce(south, 0)) AS south,
    format('{:,.2f}', coalesce(central, 0)) AS central, top_rep
FROM monthly_summary
