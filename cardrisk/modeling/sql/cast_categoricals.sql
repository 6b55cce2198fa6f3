SELECT * EXCLUDE (label, batch, in_fit) FROM $categories
