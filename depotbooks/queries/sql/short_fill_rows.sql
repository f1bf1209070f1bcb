-- The months whose typed revenue is a running total of the upper rows.
-- uses: first_match_lookup scan_reported_summary
SELECT book_id, month, reported_num AS reported, l.source_row AS last_filled_row, missed_lines,
    (total - so_far)::DECIMAL(31,2) AS missed_revenue
FROM (
    SELECT *, strftime((month || '-01')::DATE, '%b %Y') AS label, sum(coalesce(revenue, 0)) OVER whole AS total,
        sum(coalesce(revenue, 0)) OVER above AS so_far, count(*) OVER whole - count(*) OVER above AS missed_lines
    FROM first_match_lookup
    WINDOW whole AS (PARTITION BY book_id, month), above AS (PARTITION BY book_id, month ORDER BY source_row)
) l
JOIN scan_reported_summary USING (book_id, label)
WHERE measure = 'Revenue' AND abs(total::DECIMAL(30,2) - reported_num) > 0.005
    AND abs(so_far::DECIMAL(30,2) - reported_num) <= 0.005
QUALIFY l.source_row = min(l.source_row) OVER (PARTITION BY book_id, month)
