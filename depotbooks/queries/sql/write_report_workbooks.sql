-- The cells of the report workbooks, apart from the title and the note.
-- uses: report_checks
WITH months AS (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY month) AS place
    FROM monthly_summary
    JOIN report_checks USING (book_id, month, month_label)
), sheet AS (
    SELECT book_id, 'Summary' AS tab, place + 4 AS sheet_row,
        [NULL, coalesce(revenue, 0), units, invoices, coalesce(avg_invoice, 0), coalesce(north, 0), coalesce(south, 0),
            coalesce(central, 0)]::DECIMAL(28,8)[] AS numbers,
        [month_label, NULL, NULL, NULL, NULL, NULL, NULL, NULL, top_rep] AS texts
    FROM months
    UNION ALL SELECT book_id, 'Checks', place + 1, [NULL, NULL, revenue_before, revenue_now, change]::DECIMAL(28,8)[],
        [month_label, status, revenue_before_text, NULL, NULL, why]
    FROM months
    UNION ALL SELECT DISTINCT book_id, 'Summary', 4, [],
        ['Month', 'Revenue', 'Units', 'Invoices', 'Avg Invoice', 'North', 'South', 'Central', 'Top Rep']
    FROM months
    UNION ALL SELECT DISTINCT book_id, 'Checks', 1, [],
        ['Month', 'Status', 'Revenue before', 'Revenue now', 'Change', 'Why']
    FROM months
)
SELECT *
FROM (
    SELECT book_id, tab, sheet_row::INT AS sheet_row, unnest(range(1, 10))::INT AS sheet_column,
        unnest(numbers) AS number_value, unnest(texts) AS text_value
    FROM sheet
)
WHERE number_value IS NOT NULL OR text_value <> ''
