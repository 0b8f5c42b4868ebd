"""DuckDB SQL equivalent of the ROC curve query."""

ROC_CURVE = """
SELECT DISTINCT feature1 + 0.0 AS threshold,
    sum(label) OVER (ORDER BY feature1 DESC)::BIGINT AS true_positives,
    sum(1 - label) OVER (ORDER BY feature1 DESC)::BIGINT AS false_positives,
    true_positives / nullif(sum(label) OVER (), 0) AS tpr,
    false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr
FROM labelled_points WHERE isfinite(feature1) AND label IN (0, 1)
"""
