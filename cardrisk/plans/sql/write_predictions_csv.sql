SELECT txkey, pred FROM $align_to_template
