"""Python reference implementations for results that can't be expressed in SQL."""

import math
from collections import Counter

import numpy as np


def is_finite(value):
    return value is not None and math.isfinite(value)


def pairwise_auc(scores_and_labels):
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positives = np.array([score for score, label in scores_and_labels if label == 1])
    negatives = np.array([score for score, label in scores_and_labels if label == 0])
    if not (positives.size and negatives.size):
        return None
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def fit(features, labels, reg_param=0.0):
    """Return logistic regression intercept and weights via iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(features)), np.array(features, dtype=float)])
    ridge = np.diag(reg_param * design.var(axis=0, ddof=1))
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (p - np.array(labels)) / len(p) + ridge @ beta
        beta -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design / len(p) + ridge, gradient
        )
    return beta.tolist()


def score(beta, features):
    """Return (margin, probability, prediction), all None if any feature is null or non-finite."""
    if not all(map(is_finite, features)):
        return None, None, None
    margin = float(np.dot(beta, [1, *features]))
    probability = 1 / (1 + math.exp(-margin))
    return margin, probability, int(probability > 0.5)


def usable(accounts):
    return [
        account
        for account in accounts
        if None not in account.values()
        and is_finite(account["monthly_charges"] + account["total_charges"])
        and account["churn_int"] in (0, 1)
    ]


def fold(account):
    return ord(account["customer_id"][-1]) % 5 if account["customer_id"] else 0


class Churn:
    """Reference churn model. Pass `counted` to index payment methods over a larger set of rows."""

    def __init__(self, train_rows, reg_param=0.0, counted=None):
        counts = Counter(account["payment_method"] for account in counted or train_rows)
        methods_by_frequency = sorted(
            counts, key=lambda method: (-counts[method], method)
        )
        self.index = {
            method: index for index, method in enumerate(methods_by_frequency)
        }
        labels = [account["churn_int"] for account in train_rows]
        self.beta = fit(
            [self.features(account) for account in train_rows], labels, reg_param
        )

    def features(self, account):
        numeric_features = [
            account[name] for name in ("tenure", "monthly_charges", "total_charges")
        ]
        return [*numeric_features, self.index.get(account["payment_method"])]

    def score(self, account):
        return score(self.beta, self.features(account))

    def outcomes(self, accounts):
        """Return (probability, label) for each account that can be scored."""
        pairs = [(self.score(account)[1], account["churn_int"]) for account in accounts]
        return [pair for pair in pairs if pair[0] is not None]
