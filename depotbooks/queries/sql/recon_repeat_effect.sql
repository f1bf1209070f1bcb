-- The revenue that each month's repeats added at the earliest price.
-- uses: flag_repeats earliest_price
SELECT *,
    format('{} lines were pasted twice, adding {:,.2f} of revenue that never happened.', repeats, -revenue_effect)
        AS summary,
    format('{}, rows {}-{} repeat earlier lines exactly', source, first_row, last_row) AS evidence
FROM (
    SELECT book_id, month, count(*) AS repeats,
        (-sum(qty::DECIMAL(21,0) * coalesce(legacy_price, 0)))::DECIMAL(31,2) AS revenue_effect,
        min(l.source_row) AS first_row, max(l.source_row) AS last_row, min(source) AS source
    FROM flag_repeats l
    JOIN earliest_price USING (book_id, product_code)
    WHERE is_repeat_paste
    GROUP BY book_id, month
)
