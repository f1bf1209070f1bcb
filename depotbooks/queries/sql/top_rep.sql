-- Each month's best rep.
-- uses: revenue_by_rep
SELECT book_id, month, rep_name AS top_rep, rep_revenue AS top_rep_revenue FROM revenue_by_rep WHERE place = 1
