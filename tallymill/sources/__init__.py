"""Readers and writers for input tables, CSV deliveries, catalog tables and versioned tables."""
