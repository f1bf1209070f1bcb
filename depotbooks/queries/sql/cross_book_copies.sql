-- The invoiced real lines that another book has too.
-- uses: real_lines
SELECT book_id, month, source_row, line_key, invoice, count(DISTINCT book_id) OVER (PARTITION BY line_key) AS books,
    min(book_id) OVER (PARTITION BY line_key) AS lowest_book_id
FROM real_lines
WHERE invoice IS NOT NULL
QUALIFY books > 1
