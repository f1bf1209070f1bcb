-- Each Summary under the old workbook's rules.
-- uses: first_match_lookup
WITH totals AS (
    SELECT book_id, month, coalesce(sum(f.revenue), 0)::DECIMAL(31,2) AS revenue, sum(f.qty)::BIGINT AS units,
        count(DISTINCT invoice) AS invoices,
        coalesce(sum(f.revenue) FILTER (region = 'North'), 0)::DECIMAL(31,2) AS north,
        coalesce(sum(f.revenue) FILTER (region = 'South'), 0)::DECIMAL(31,2) AS south,
        coalesce(sum(f.revenue) FILTER (region = 'Central'), 0)::DECIMAL(31,2) AS central
    FROM first_match_lookup f
    JOIN pasted_lines USING (book_id, month, source_row)
    GROUP BY book_id, month
), best AS (
    SELECT book_id, month, name AS top_rep
    FROM first_match_lookup
    JOIN (SELECT book_id, rep_code, first(name ORDER BY source_row) AS name FROM rep_rows GROUP BY ALL)
        USING (book_id, rep_code)
    GROUP BY book_id, month, rep_code, name
    QUALIFY row_number() OVER (PARTITION BY book_id, month ORDER BY coalesce(sum(revenue), 0) DESC, min(source_row)) = 1
)
SELECT book_id, month, strftime((month || '-01')::DATE, '%b %Y') AS month_label, revenue, units, invoices,
    (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + invoices) // nullif(2 * invoices, 0))::DECIMAL(31,0)
        * 0.01)::DECIMAL(31,2) AS avg_invoice,
    north, south, central, top_rep
FROM totals
LEFT JOIN best USING (book_id, month)
