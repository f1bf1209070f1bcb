-- The reported months of the books that pass the checks, and one row for each book that gets no report.
-- uses: build_marts report_checks report_evidence
SELECT book_id, month, 'reported' AS outcome, revenue, units, s.status, revenue_gap, repeat_effect, price_effect,
    unexplained, why, evidence_lines
FROM build_marts
JOIN recon_status s USING (book_id, month)
JOIN report_checks USING (book_id, month)
JOIN (SELECT book_id, month, count(evidence) AS evidence_lines FROM report_evidence GROUP BY ALL) USING (book_id, month)
UNION ALL BY NAME
SELECT DISTINCT book_id, if(book_passed, 'no_header', 'held_back') AS outcome
FROM dq_gate
WHERE book_id IN (SELECT book_id FROM pasted_lines)
    AND (NOT book_passed OR book_id NOT IN (SELECT book_id FROM summary_headers))
