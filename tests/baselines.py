"""NumPy reference implementations used as baselines for the Spark models."""

import numpy as np


def logistic_accuracy(
    features: np.ndarray, labels: np.ndarray, train: np.ndarray, test: np.ndarray
) -> float:
    """Fit an unregularized logistic regression with Newton's method and return its test accuracy."""
    design = np.column_stack(
        [
            np.ones(len(features)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    x_train = design[train]
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train * (probabilities * (1 - probabilities))[:, None]).T @ x_train
        weights += (
            np.linalg.pinv(hessian, rcond=1e-10)
            @ x_train.T
            @ (labels[train] - probabilities)
        )
    return float(np.mean((design[test] @ weights > 0) == labels[test]))


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([((other_points - point) ** 2).sum(axis=1) for point in points])


def is_within_rank_error(
    value: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    """Return whether ``value`` occurs in ``values`` within ``rank_error * n + 1`` ranks of the given quantile."""
    ranks = [
        rank
        for rank, candidate in enumerate(sorted(values), start=1)
        if candidate == value
    ]
    return any(
        abs(rank - quantile * len(values)) <= rank_error * len(values) + 1
        for rank in ranks
    )
