-- The row of each Summary's header.
SELECT book_id, min(source_row) AS header_row
FROM summary_rows
WHERE list_transform(cells[1:9], lambda cell: coalesce(cell.text, ''))
    = ['Month', 'Revenue', 'Units', 'Invoices', 'Avg Invoice', 'North', 'South', 'Central', 'Top Rep']
GROUP BY book_id
