-- The causes of the months in which some cell differs.
-- uses: recon_cell_diff recon_repeat_effect recon_stale_price_effect
SELECT book_id, month, kind, (row_number() OVER (PARTITION BY book_id, month ORDER BY kind))::INT AS cause_number,
    revenue_effect, summary
FROM (
    SELECT book_id, month, 'repeated_paste' AS kind, revenue_effect, summary FROM recon_repeat_effect
    UNION ALL SELECT book_id, month, 'stale_price', revenue_effect, summary FROM recon_stale_price_effect
)
SEMI JOIN recon_cell_diff USING (book_id, month)
