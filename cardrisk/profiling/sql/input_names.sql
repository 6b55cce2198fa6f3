-- The names of the numeric inputs, also where there is no transaction.
SELECT feature
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (txkey, label, batch))) FROM $numeric_inputs WHERE false)
    ON COLUMNS(*) INTO NAME feature VALUE size
)
