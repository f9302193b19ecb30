"""Logistic regression with greedy forward selection over high-dimensional sparse features."""

import numpy as np

# Fitting stops when no step improves the log-likelihood by at least this much.
_MIN_GAIN = 0.05

_L2_PENALTY = 0.05
_MAX_STEP_SIZE = 2.0
_MAX_ITERATIONS = 2000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    labels: np.ndarray,
    dense: np.ndarray,
    prior: np.ndarray,
    sparse_entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    selection_costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by alternating Newton steps on the dense weights and the highest-gain sparse weight.

    Args:
        dense: a few features present in every row. Their weights are regularised towards `prior`.
        sparse_entries: the sparse features in COO format, as row, feature and value arrays.
        selection_costs: the log-likelihood gain each sparse feature needs in order to be selected.

    Returns:
        The dense weights and the sparse weights. The latter are non-negative and mostly zero.
    """
    rows, features, values = sparse_entries
    n_features = len(selection_costs)
    dense_weights, sparse_weights = prior.astype(float), np.zeros(n_features)
    sparse_logits = np.zeros(len(labels))

    def compute_residuals_and_variances() -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(dense @ dense_weights + sparse_logits)
        return labels - probs, probs * (1 - probs)

    for _ in range(_MAX_ITERATIONS):
        residuals, variances = compute_residuals_and_variances()
        dense_grad = dense.T @ residuals - (dense_weights - prior)
        dense_step = np.linalg.solve(
            (dense.T * variances) @ dense + np.eye(len(dense_weights)), dense_grad
        )
        dense_weights += dense_step / max(1, np.abs(dense_step).max())

        residuals, variances = compute_residuals_and_variances()
        grads = (
            np.bincount(features, values * residuals[rows], n_features)
            - _L2_PENALTY * sparse_weights
        )
        hess_diag = (
            np.bincount(features, values**2 * variances[rows], n_features) + _L2_PENALTY
        )
        steps = np.clip(
            grads / hess_diag,
            -np.minimum(sparse_weights, _MAX_STEP_SIZE),
            _MAX_STEP_SIZE,
        )
        gains = (
            steps * grads
            - hess_diag * steps**2 / 2
            - selection_costs * (sparse_weights == 0)
        )
        if gains.max(initial=0) >= _MIN_GAIN:
            best = gains.argmax()
            sparse_weights[best] += steps[best]
            is_best = features == best
            sparse_logits[rows[is_best]] += steps[best] * values[is_best]
        elif dense_step @ dense_grad < _MIN_GAIN:
            break
    return dense_weights, sparse_weights
