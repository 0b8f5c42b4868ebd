"""Daily sales per store and product: window measures, history tables and feed validation."""
