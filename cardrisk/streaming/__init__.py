"""Structured Streaming jobs on the live feed. Results are independent of arrival order, batch size and restarts."""
