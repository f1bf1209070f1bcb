-- The runs of repeats whose rows and originals both rise by one.
-- uses: flag_repeats
SELECT book_id, month, min(source_row) AS first_row, max(source_row) AS last_row, count(*) AS lines,
    sum(qty)::BIGINT AS units, min(original) AS original_row
FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, month, source_row - original ORDER BY source_row) AS place
    FROM (SELECT *, min(source_row) OVER (PARTITION BY book_id, month, line_key) AS original FROM flag_repeats)
    WHERE is_repeat_paste
)
GROUP BY book_id, month, source_row - original, source_row - place
