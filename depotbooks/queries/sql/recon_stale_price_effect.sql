-- Each month's stale prices as one cause.
-- uses: recon_stale_price_detail
SELECT book_id, month, count(*) AS price_groups, sum(d.revenue_effect)::DECIMAL(31,2) AS revenue_effect,
    count(*) || ' products were priced at their old price; the new prices from Products were never used, '
        || format('understating revenue by {:,.2f}.', sum(d.revenue_effect)) AS summary,
    string_agg(evidence, chr(10) ORDER BY product_code, unit_price, product_name NULLS FIRST) AS evidence
FROM recon_stale_price_detail d
GROUP BY book_id, month
