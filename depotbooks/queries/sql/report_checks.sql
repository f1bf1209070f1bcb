-- The report's Checks table.
-- uses: reconcile_books
SELECT book_id, month, s.month_label, s.status, reported_num AS revenue_before, reported_text AS revenue_before_text,
    computed_num AS revenue_now, nullif(revenue_gap, 0) AS change,
    CASE WHEN why <> '' THEN why WHEN s.status = 'new' THEN 'First month produced by the pipeline.'
        ELSE 'Matches the old workbook.' END AS why
FROM recon_status s
JOIN reconcile_books USING (book_id, month)
LEFT JOIN (FROM recon_cell_diff WHERE measure = 'Revenue') USING (book_id, month)
