"""Shared utilities for corpus operators: Arrow batches, words, hashing and document ids."""
