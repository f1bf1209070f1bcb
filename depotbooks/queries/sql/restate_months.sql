-- The months with a line whose price the edits changed, before and after.
-- uses: monthly_summary stream_price_windows
WITH repriced AS (
    SELECT l.book_id, month, rep_code, qty::DECIMAL(21,0) * p.unit_price AS revenue,
        l.unit_price IS DISTINCT FROM p.unit_price AS differs
    FROM priced_lines l
    LEFT JOIN stream_price_windows p ON p.book_id = l.book_id AND p.product_code = l.product_code
        AND p.effective_from <= sale_date AND sale_date < coalesce(effective_to, 'infinity'::DATE)
    WHERE NOT is_repeat_paste
), afterwards AS (
    SELECT book_id, month, sum(revenue)::DECIMAL(31,2) AS revenue_after,
        first(name ORDER BY revenue DESC, name) FILTER (name IS NOT NULL AND revenue IS NOT NULL) AS top_rep_after
    FROM (
        SELECT book_id, month, name, sum(revenue) AS revenue
        FROM repriced
        LEFT JOIN rep_rows USING (book_id, rep_code)
        GROUP BY ALL
    )
    GROUP BY book_id, month
)
SELECT book_id, month, repriced_lines, revenue AS revenue_before, revenue_after,
    (coalesce(revenue_after, 0) - coalesce(revenue, 0))::DECIMAL(31,2) AS change, top_rep AS top_rep_before, top_rep_after
FROM (SELECT book_id, month, count(*) AS repriced_lines FROM repriced WHERE differs GROUP BY book_id, month)
JOIN monthly_summary USING (book_id, month)
JOIN afterwards USING (book_id, month)
