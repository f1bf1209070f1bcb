-- The first copy of every line, and how often it was pasted.
-- uses: flag_repeats
SELECT * EXCLUDE (is_repeat_paste), count(*) OVER (PARTITION BY book_id, month, line_key) AS copies
FROM flag_repeats
QUALIFY NOT is_repeat_paste
