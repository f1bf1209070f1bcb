-- The months whose pasted lines are not the fact's lines plus the repeats.
-- uses: fact_sales_lines
SELECT book_id, month, count(is_repeat_paste) AS pasted, count(*) FILTER (is_repeat_paste) AS repeats,
    count(in_fact) AS kept
FROM (FROM flag_repeats UNION ALL BY NAME SELECT book_id, month, true AS in_fact FROM fact_sales_lines)
GROUP BY book_id, month
HAVING pasted <> kept + repeats
