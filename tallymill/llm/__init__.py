"""Corpus preparation for language model training. See this package's README for an overview."""
