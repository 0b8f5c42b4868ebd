"""Batch text queries that use the same tokenization as the streaming word counts."""
