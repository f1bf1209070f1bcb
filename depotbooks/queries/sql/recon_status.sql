-- Each month's revenue gap, its parts and its status.
-- uses: recon_causes
SELECT s.book_id, s.month, month_label, coalesce(cells, 0) AS differing_cells, coalesce(gap, 0) AS revenue_gap,
    coalesce(repeats.revenue_effect, 0) AS repeat_effect, coalesce(prices.revenue_effect, 0) AS price_effect,
    (revenue_gap - repeat_effect - price_effect)::DECIMAL(31,2) AS unexplained,
    CASE WHEN typed.label IS NULL THEN 'new' WHEN differing_cells = 0 THEN 'match'
        WHEN abs(unexplained) < 0.01 THEN 'explained' ELSE 'unexplained' END AS status
FROM monthly_summary s
JOIN summary_headers USING (book_id)
LEFT JOIN (
    SELECT book_id, month, count(*) AS cells, max(delta) FILTER (measure = 'Revenue') AS gap
    FROM recon_cell_diff
    GROUP BY book_id, month
) USING (book_id, month)
LEFT JOIN (FROM recon_causes WHERE kind = 'repeated_paste') repeats USING (book_id, month)
LEFT JOIN (FROM recon_causes WHERE kind = 'stale_price') prices USING (book_id, month)
LEFT JOIN scan_reported_summary typed ON typed.book_id = s.book_id AND label = month_label AND measure = 'Revenue'
