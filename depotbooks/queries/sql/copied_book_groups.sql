-- Every book with all the books that copied lines lead to from it.
-- uses: flag_repeats
WITH RECURSIVE held AS (
    SELECT DISTINCT book_id, line_key FROM flag_repeats WHERE invoice IS NOT NULL
), links AS (
    SELECT a.book_id, b.book_id AS other, line_key FROM held a JOIN held b USING (line_key) WHERE a.book_id <> b.book_id
), reach AS (
    SELECT DISTINCT book_id, book_id AS other FROM pasted_lines
    UNION SELECT reach.book_id, links.other FROM reach JOIN links ON links.book_id = reach.other
)
SELECT book_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(DISTINCT line_key) FROM links WHERE links.book_id = reach.book_id) AS shared_lines
FROM reach
GROUP BY book_id
