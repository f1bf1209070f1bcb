-- The typed figures by label and measure.
-- uses: summary_headers
SELECT book_id, label, measure, source_row, cells[place].num AS reported_num, cells[place].text AS reported_text
FROM (
    SELECT *, unnest(range(2, 10)) AS place,
        unnest(['Revenue', 'Units', 'Invoices', 'Avg Invoice', 'North', 'South', 'Central', 'Top Rep']) AS measure
    FROM (
        SELECT *, cells[1].text AS label
        FROM summary_rows
        JOIN summary_headers USING (book_id)
        WHERE source_row > header_row AND label <> ''
        QUALIFY source_row = max(source_row) OVER (PARTITION BY book_id, label)
    )
)
