"""Logistic regression on a bounded sample, with helpers for preparing training labels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate a classifier."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping invalid and conflicting labels."""
    label = F.col(label_col).cast("int")
    valid_df = labels_df.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    valid_df = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return valid_df.filter(F.col("label") == F.col("highest")).drop("highest")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return features @ self.weights + self.intercept

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, ridge: float) -> "Logistic":
        """Minimise L2-regularised log loss using Newton's method with backtracking line search."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        coefs = np.zeros(design_matrix.shape[1])

        def compute_loss(params: np.ndarray) -> float:
            logits = design_matrix @ params
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + ridge * (params @ params) / 2
            )

        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ coefs)
            gradient = design_matrix.T @ (probs - targets) + ridge * coefs
            weighted = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted.T @ weighted + ridge * np.eye(len(coefs)), gradient
            )
            current_loss = compute_loss(coefs)
            if step @ gradient <= _CONVERGENCE_TOLERANCE * (1 + current_loss):
                break
            while compute_loss(coefs - step) > current_loss:
                step /= 2
            coefs -= step
        return cls(coefs[:-1], float(coefs[-1]))

    @classmethod
    def calibrate(cls, scores: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling, smoothing the targets to avoid overconfidence on small samples."""
        n_pos = np.sum(labels == 1)
        n_neg = np.sum(labels == 0)
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        return cls.fit(scores, targets, ridge=1e-3)
