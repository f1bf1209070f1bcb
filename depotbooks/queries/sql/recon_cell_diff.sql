-- The typed cells that differ from the rebuilt Summary.
-- uses: differing_cells
SELECT * EXCLUDE (rules) FROM differing_cells WHERE rules = 'new'
