-- One line of text columns per reconciled month.
-- uses: recon_status
SELECT book_id, month, month_label, status,
    if(revenue_gap = 0, '', if(revenue_gap > 0, '+', '') || format('{:,.2f}', revenue_gap)) AS revenue_change,
    coalesce(why, '') AS why
FROM recon_status
LEFT JOIN (
    SELECT book_id, month, string_agg(summary, ' ' ORDER BY cause_number) AS why FROM recon_causes GROUP BY book_id, month
) USING (book_id, month)
