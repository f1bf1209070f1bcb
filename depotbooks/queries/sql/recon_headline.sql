-- Revenue overstated and understated, and months matched, per book and overall.
-- uses: recon_status
SELECT if(grouping(book_id) = 1, 'all', 'book') AS scope, book_id,
    coalesce(-sum(revenue_effect) FILTER (revenue_effect < 0), 0)::DECIMAL(31,2) AS overstated,
    coalesce(sum(revenue_effect) FILTER (revenue_effect > 0), 0)::DECIMAL(31,2) AS understated,
    count(*) FILTER (status = 'match') AS months_matched, count(status) AS months
FROM (FROM recon_status UNION ALL BY NAME FROM recon_causes)
GROUP BY ROLLUP (book_id)
