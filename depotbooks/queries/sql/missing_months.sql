-- The months without lines between each book's first and last.
-- uses: scan_reported_summary
SELECT book_id, strftime(day, '%Y-%m') AS month,
    EXISTS (FROM scan_reported_summary s WHERE s.book_id = m.book_id AND label = strftime(m.day, '%b %Y')) AS is_reported,
    (SELECT count(*) FROM drop_files d WHERE d.book_id = m.book_id AND file_name = strftime(m.day, '%Y-%m.csv'))
        AS deliveries
FROM (
    SELECT book_id, unnest(range((min(month) || '-01')::DATE, (max(month) || '-01')::DATE, INTERVAL 1 MONTH)) AS day
    FROM pasted_lines
    GROUP BY book_id
) m
WHERE NOT EXISTS (FROM pasted_lines l WHERE l.book_id = m.book_id AND l.month = strftime(m.day, '%Y-%m'))
