SELECT * FROM $featured_history SEMI JOIN key_template USING (txkey)
