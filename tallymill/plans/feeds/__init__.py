"""Data quality checks across all CSV feeds."""
