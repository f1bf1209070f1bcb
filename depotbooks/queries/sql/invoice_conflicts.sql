-- The invoices whose real lines contradict each other.
-- uses: real_lines
SELECT book_id, invoice, count(*) AS lines, count(DISTINCT sale_date) AS dates, count(DISTINCT customer) AS customers,
    count(DISTINCT rep_code) AS reps, count(DISTINCT product_code) FILTER (listed > 1) AS doubled_products,
    min(sale_date) AS first_sale
FROM (SELECT *, count(*) OVER (PARTITION BY book_id, invoice, product_code) AS listed FROM real_lines)
WHERE invoice IS NOT NULL
GROUP BY book_id, invoice
HAVING dates > 1 OR customers > 1 OR reps > 1 OR doubled_products > 0
