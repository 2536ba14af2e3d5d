"""Data quality checks that list invalid rows, and table profiling statistics."""
