"""Data profiling: quality checks, spending profiles and feature distributions by class."""
