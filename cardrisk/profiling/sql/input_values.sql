-- One row per transaction and numeric input, null values included.
SELECT * FROM $numeric_inputs
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (txkey, label, batch))))
