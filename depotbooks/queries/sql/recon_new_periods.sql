-- The labels that only the lines or only the Summary has.
-- uses: scan_reported_summary
SELECT book_id, label, if(month IS NULL, 'reported_only', 'new') AS side, month
FROM (
    SELECT DISTINCT book_id, month, strftime((month || '-01')::DATE, '%b %Y') AS label
    FROM pasted_lines
    JOIN summary_headers USING (book_id)
)
FULL JOIN (FROM scan_reported_summary WHERE measure = 'Revenue') USING (book_id, label)
WHERE month IS NULL OR measure IS NULL
