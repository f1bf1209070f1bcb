-- The typed cells that differ from the Summary under the old rules.
-- uses: differing_cells
SELECT * EXCLUDE (rules) FROM differing_cells WHERE rules = 'old'
