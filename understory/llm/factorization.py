"""Scoring and training for a factorization machine over sparse rows (Rendle, 2010)."""

from __future__ import annotations

import numpy as np

from understory.llm.text_features import SparseRows

BATCH_ROWS = 32
LEARNING_RATE = 0.1
FACTOR_LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
INIT_SCALE = 0.02


def initial_parameters(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialize one row per feature: its linear weight, followed by ``rank`` latent factors.

    There is no bias term, since the feature values of each statistic sum to one.
    """
    parameters = np.random.default_rng(seed).normal(
        0, INIT_SCALE, (num_features, 1 + rank)
    )
    parameters[:, 0] = 0
    return parameters.astype(np.float32)


def predict_probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the sigmoid of each row's linear terms plus pairwise feature interactions."""
    return _forward(parameters, rows)[0]


def run_adagrad(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray, steps: int, seed: int
) -> np.ndarray:
    """Return the parameters after ``steps`` AdaGrad updates on random mini-batches (log loss)."""
    parameters, grad_sq_sums = parameters.copy(), np.full_like(parameters, 1e-3)
    learning_rates = np.full(parameters.shape[1], FACTOR_LEARNING_RATE, np.float32)
    learning_rates[0] = LEARNING_RATE
    for indices in np.random.default_rng(seed).integers(
        len(labels), size=(steps, BATCH_ROWS)
    ):
        batch = rows.take(indices)
        scores, terms, sums = _forward(parameters, batch)
        row_ids = np.repeat(np.arange(BATCH_ROWS), np.diff(batch.offsets))
        term_grads = sums[row_ids] - terms
        term_grads[:, 0] = 1
        term_grads *= (batch.values * (scores - labels[indices])[row_ids] / BATCH_ROWS)[
            :, None
        ]

        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in term_grads.T]
        )
        gradient += WEIGHT_DECAY * parameters[feature_ids]
        grad_sq_sums[feature_ids] += gradient**2
        parameters[feature_ids] -= (
            learning_rates * gradient / np.sqrt(grad_sq_sums[feature_ids])
        )
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass in linear time: pairwise sum = (squared sum - sum of squares) / 2."""
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.offsets[:-1])
    sq_sums = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets[:-1]
    )
    logits = sums[:, 0] + 0.5 * (
        np.square(sums[:, 1:], dtype=np.float64).sum(axis=1) - sq_sums
    )
    return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums
