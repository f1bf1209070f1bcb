-- From each month's typed revenue to the rebuilt one.
-- uses: monthly_totals scan_reported_summary first_match_lookup recon_repeat_effect recon_stale_price_effect
SELECT s.book_id, s.month, round(reported_num, 2)::DECIMAL(31,2) AS reported,
    (by_formulas - reported)::DECIMAL(31,2) AS typing_effect,
    (at_earliest - by_formulas)::DECIMAL(31,2) AS lookup_order_effect,
    coalesce(r.revenue_effect, 0) AS repeat_effect, coalesce(p.revenue_effect, 0) AS price_effect,
    (coalesce(revenue, 0) - reported - typing_effect - lookup_order_effect - repeat_effect - price_effect)::DECIMAL(31,2)
        AS other_effect,
    coalesce(revenue, 0) AS computed
FROM monthly_totals s
JOIN (
    SELECT book_id, month, coalesce(sum(revenue), 0) AS by_formulas,
        coalesce(sum(qty::DECIMAL(21,0) * legacy_price), 0) AS at_earliest
    FROM first_match_lookup
    LEFT JOIN earliest_price USING (book_id, product_code)
    GROUP BY book_id, month
) USING (book_id, month)
LEFT JOIN recon_repeat_effect r USING (book_id, month)
LEFT JOIN recon_stale_price_effect p USING (book_id, month)
JOIN scan_reported_summary typed ON typed.book_id = s.book_id AND label = month_label AND measure = 'Revenue'
WHERE reported_num IS NOT NULL
