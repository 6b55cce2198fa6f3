SELECT threshold, f1 FROM $precision_recall_curve WHERE point > 0
