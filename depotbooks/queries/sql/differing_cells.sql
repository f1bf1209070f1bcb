-- The typed cells that differ from the Summary under the new rules, and under the old.
-- uses: scan_reported_summary monthly_summary legacy_summary
SELECT *, round(computed_num - reported_num, 2)::DECIMAL(31,2) AS delta
FROM (
    SELECT rules, book_id, month, measure, reported_num,
        CASE WHEN reported_num IS NULL THEN coalesce(reported_text, 'blank') END AS reported_text,
        CASE WHEN measure <> 'Top Rep' THEN coalesce(number, 0) END::DECIMAL(31,2) AS computed_num,
        CASE WHEN measure = 'Top Rep' THEN coalesce(top_rep, 'blank') END AS computed_text
    FROM (
        SELECT rules, book_id, month, month_label AS label, top_rep,
            unnest(['Revenue', 'Units', 'Invoices', 'Avg Invoice', 'North', 'South', 'Central', 'Top Rep']) AS measure,
            unnest([revenue, units, invoices, avg_invoice, north, south, central, NULL]) AS number
        FROM (SELECT 'new' AS rules, * FROM monthly_summary UNION ALL SELECT 'old', * FROM legacy_summary)
    )
    JOIN scan_reported_summary USING (book_id, label, measure)
)
WHERE reported_text IS DISTINCT FROM computed_text OR abs(computed_num - reported_num) > 0.005
