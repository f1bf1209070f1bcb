-- The price lists after each row's latest valid edit.
WITH winners AS (
    FROM price_edits
    WHERE is_cleared OR effective_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_id, source_row ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT book_id, source_row, w.code, w.name, w.category, w.unit_price, w.effective_from,
    if(p.effective_from IS NULL, 'inserted', 'updated') AS change, edit_id
FROM winners w
LEFT JOIN price_rows p USING (book_id, source_row)
WHERE NOT is_cleared
UNION ALL
SELECT book_id, source_row, code, name, category, unit_price, effective_from, 'kept', NULL
FROM price_rows
ANTI JOIN winners USING (book_id, source_row)
