"""I/O for input tables, incoming CSV files, persisted results and scratch storage."""
