SELECT * FROM $featured_history WHERE batch <= 2
