"""Behavioural transaction features by card, cardholder, category, merchant, location and time."""
