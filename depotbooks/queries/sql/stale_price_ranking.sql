-- Each year's twenty products with the most revenue misstated by stale prices.
-- uses: recon_stale_price_detail
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY misstated DESC, product_code))::INT AS place,
    * EXCLUDE (year)
FROM (
    SELECT month[:4]::INT AS year, product_code, sum(abs(revenue_effect))::DECIMAL(31,2) AS misstated,
        sum(revenue_effect)::DECIMAL(31,2) AS net_effect, sum(qty)::BIGINT AS units, count(DISTINCT book_id) AS books
    FROM recon_stale_price_detail
    GROUP BY ALL
)
QUALIFY place <= 20
