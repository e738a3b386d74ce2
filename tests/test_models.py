"""Tests for the models against NumPy reference implementations and on degenerate data."""

import threading
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.models import clustering
from tallyworks.models.least_squares import Moments, recursive_feature_elimination
from tests.support import make_df, collect_tuples

NUM_ACCOUNTS = 600


def build_design_matrix(x):
    """Standardise the features and prepend an intercept column."""
    return np.column_stack(
        [
            np.ones(len(x)),
            (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1),
        ]
    )


def fit_logistic_regression(x, y, sample_weights=1):
    coefficients = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.lstsq(
            x.T * (sample_weights * p * (1 - p)) @ x, x.T @ (sample_weights * (y - p))
        )[0]
    return coefficients


def roc_auc(labels, scores):
    return np.mean((np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2)


def squared_centroid_distances(points, labels):
    """Return the squared Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_constant_features_are_eliminated_first_and_fit_handles_collinearity(spark):
    rows = [(x, 0.1, 2 * x, 0.7, 3 * x + 1) for x in (1, 2, 4)]
    train_df = make_df(
        spark, "x double, fixed double, doubled double, flat double, y double", rows
    )
    features = train_df.columns[:-1]
    assert collect_tuples(
        recursive_feature_elimination(train_df, features, "y"), "rank", "feature"
    )[2:] == [(3, "flat"), (4, "fixed")]
    predictions_df = train_df.select(
        Moments(train_df, features, "y").fit(features).prediction()
    )
    assert [value for (value,) in collect_tuples(predictions_df)] == pytest.approx(
        [4, 7, 13]
    )


def test_kmeans_reports_non_convergence(spark):
    points_df = make_df(
        spark, "x double", zip(np.random.default_rng(2).exponential(size=2000).tolist())
    )
    assert not clustering.fit_kmeans(
        points_df, ["x"], k=8, restarts=1, iterations=1
    ).converged
