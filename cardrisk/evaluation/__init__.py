"""Model evaluation: precision-recall and ROC metrics, threshold tuning, calibration and alert error analysis."""
