-- Each rep code's monthly revenue and rank, before and after the corrections.
-- uses: first_match_lookup priced_lines
SELECT *, (new_revenue - old_revenue)::DECIMAL(31,2) AS change,
    (rank() OVER (PARTITION BY book_id, month ORDER BY old_revenue DESC))::INT AS old_rank,
    (rank() OVER (PARTITION BY book_id, month ORDER BY new_revenue DESC))::INT AS new_rank
FROM (
    SELECT book_id, month, rep_code, coalesce(sum(f.revenue), 0)::DECIMAL(31,2) AS old_revenue,
        coalesce(sum(p.revenue) FILTER (NOT is_repeat_paste), 0)::DECIMAL(31,2) AS new_revenue
    FROM first_match_lookup f
    JOIN priced_lines p USING (book_id, month, source_row, rep_code)
    GROUP BY book_id, month, rep_code
)
