SELECT txkey, numbers.label, CASE numbers.label WHEN 1 THEN 9.35 WHEN 0 THEN 1 END::DOUBLE AS weight,
       texts.* EXCLUDE (txkey, label, batch, in_fit), numbers.* EXCLUDE (txkey, label, batch)
FROM $categories AS texts JOIN $numeric_inputs AS numbers USING (txkey)
