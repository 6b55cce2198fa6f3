"""Fraud model features, training, validation and explainability."""
