"""Logistic regression on sparse features, for models trained on a small labelled table.

Training runs on the driver. The model consists of a few arrays that are serialised with the tasks
and applied to whole Arrow batches.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

NUM_ITERATIONS = 80
LEARNING_RATE = 0.2


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with `height` rows. Column ids can be arbitrary integers."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LogisticModel(NamedTuple):
    """Per-class `weights` for the feature `columns` seen in training, and a per-class `bias`."""

    columns: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        num_classes: int,
        l2_penalty: float,
    ) -> "LogisticModel":
        """Fit with Adam, minimising mean log loss plus `l2_penalty` / 2 times the squared weights."""
        columns, column_indices = np.unique(features.columns, return_inverse=True)
        matrix = features._replace(columns=column_indices)
        transposed = SparseFeatures(
            len(columns), column_indices, features.rows, features.values
        )
        targets = np.eye(num_classes)[:, labels]
        params, first_moment, second_moment = np.zeros(
            (3, num_classes, len(columns) + 1)
        )
        weights, bias = params[:, :-1], params[:, -1:]
        for step in range(1, NUM_ITERATIONS + 1):
            errors = (
                softmax((_sparse_matmul(matrix, weights) + bias).T).T - targets
            ) / features.height
            weight_gradient = _sparse_matmul(transposed, errors) + l2_penalty * weights
            gradient = np.column_stack([weight_gradient, errors.sum(axis=1)])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
            params -= (
                LEARNING_RATE
                * (1 - step / NUM_ITERATIONS)
                * first_moment
                / (1 - 0.9**step)
                / rms
            )
        return cls(columns, weights, bias)

    def logits(self, features: SparseFeatures) -> np.ndarray:
        """Return the class logits for each row, ignoring features not seen in training."""
        column_indices = pd.Index(self.columns).get_indexer(features.columns)
        seen = column_indices >= 0
        matrix = SparseFeatures(
            features.height,
            features.rows[seen],
            column_indices[seen],
            features.values[seen],
        )
        return (_sparse_matmul(matrix, self.weights) + self.bias).T


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sparse_matmul(matrix: SparseFeatures, vectors: np.ndarray) -> np.ndarray:
    products = (vector[matrix.columns] * matrix.values for vector in vectors)
    return np.array(
        [np.bincount(matrix.rows, product, matrix.height) for product in products]
    )
