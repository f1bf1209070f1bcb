-- The runs of absent invoice numbers within each book's series.
SELECT book_id, series, lag(number) OVER in_order + 1 AS first_missing, number - 1 AS last_missing,
    number - first_missing AS missing, lag(latest) OVER in_order AS last_sale_before, earliest AS first_sale_after
FROM (
    SELECT book_id, left(invoice, length(invoice) - length(digits)) AS series, digits::BIGINT AS number,
        min(sale_date) AS earliest, max(sale_date) AS latest
    FROM (SELECT *, regexp_extract(invoice, '[0-9]+\z') AS digits FROM pasted_lines)
    WHERE length(digits) BETWEEN 1 AND 18
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY book_id, series ORDER BY number)
QUALIFY missing > 0
