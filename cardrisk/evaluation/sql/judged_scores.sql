-- The usable scores whose label is known.
SELECT * FROM $usable_scores WHERE label IN (0, 1)
