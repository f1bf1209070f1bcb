-- The regions that have no column in the Summary.
SELECT book_id, 'stg_reps.region' AS target, region AS value, count(*) AS occurrences, min(source_row) AS first_row
FROM rep_rows
WHERE region NOT IN ('North', 'South', 'Central')
GROUP BY book_id, region
