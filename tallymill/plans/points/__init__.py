"""Binary classification and ROC analysis of labelled 2D points."""
