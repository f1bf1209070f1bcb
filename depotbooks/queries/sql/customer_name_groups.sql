-- Every spelling with all the spellings that single edits lead to from it.
WITH RECURSIVE names AS (
    SELECT book_id, customer, count(*) AS lines, lower(customer) AS name
    FROM pasted_lines
    WHERE customer IS NOT NULL
    GROUP BY book_id, customer
), pairs AS (
    SELECT book_id, a.customer, b.customer AS other, a.name AS x, b.name AS y
    FROM names a
    JOIN names b USING (book_id)
    WHERE abs(length(x) - length(y)) <= 1 AND a.customer <> b.customer
        AND (starts_with(y, left(x, length(x) // 2)) OR ends_with(y, right(x, length(x) // 2)))
), links AS (
    -- Counted in characters, where DuckDB's levenshtein would count bytes.
    FROM pairs
    WHERE x = y OR list_bool_or(list_transform(range(greatest(length(x), length(y))), lambda i: left(x, i) = left(y, i)
        AND (x[i + 2:] = y[i + 2:] OR x[i + 2:] = y[i + 1:] OR x[i + 1:] = y[i + 2:])))
), reach AS (
    SELECT book_id, customer, customer AS other FROM names
    UNION SELECT r.book_id, r.customer, l.other FROM reach r JOIN links l ON l.book_id = r.book_id AND l.customer = r.other
)
SELECT r.book_id, r.customer, own.lines, first(other ORDER BY member.lines DESC, other) AS main_spelling,
    count(*) AS spellings
FROM reach r
JOIN names own USING (book_id, customer)
JOIN names member ON member.book_id = r.book_id AND member.customer = r.other
GROUP BY r.book_id, r.customer, own.lines
