-- Every line of evidence under its month and cause.
-- uses: recon_status
SELECT book_id, month, (row_number() OVER (
        PARTITION BY book_id, month ORDER BY cause_number, product_code, unit_price, product_name NULLS FIRST
    ))::INT AS line_number, status, kind, summary, evidence
FROM recon_status
LEFT JOIN recon_causes USING (book_id, month)
LEFT JOIN (
    SELECT book_id, month, 'repeated_paste' AS kind, evidence FROM recon_repeat_effect
    UNION ALL BY NAME SELECT *, 'stale_price' AS kind FROM recon_stale_price_detail
) USING (book_id, month, kind)
