"""Subscriber churn: input file validation, and model training, scoring and evaluation."""
