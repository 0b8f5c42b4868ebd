"""Binary classification: category indexing, logistic regression and ROC analysis."""
