"""Logistic regression on hashed features, trained on posterior labels."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import mix64, segment_ids
from tillscope.llm.label_model import sigmoid
from tillscope.skew import Transform

BUCKET_BITS = 24
MAX_FEATURES = 4096

_TRAINING_STEPS = 300
_STEP_SIZE = 1.0

_L1_PENALTY = 0.3
_L2_PENALTY = 0.2
# Below this row count, regularization and the feature selection threshold are scaled down
# proportionally, as they would otherwise dominate the data.
_SMALL_SAMPLE_ROWS = 100


class Features(NamedTuple):
    """A sparse matrix in COO format, sorted by row, with ``size`` rows and one column per hash bucket."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, codes: np.ndarray, row_lengths: np.ndarray) -> "Features":
        """Hash integer codes and count them by row and bucket. ``row_lengths`` gives the number of codes per row."""
        buckets = (mix64(codes.astype(np.uint64)) >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        )
        entries, counts = np.unique(
            (segment_ids(row_lengths) << BUCKET_BITS) | buckets, return_counts=True
        )
        return cls(
            len(row_lengths),
            entries >> BUCKET_BITS,
            entries & ((1 << BUCKET_BITS) - 1),
            counts,
        )


@dataclass(frozen=True)
class LinearScorer:
    """A sparse linear model: a bias and the nonzero hash bucket weights, in ascending bucket order."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "LinearScorer":
        """Fit by proximal AdaGrad to each row's probability of being good, weighted by ``sample_weights``.

        Feature weights are constrained to be non-positive. Features represent defects, so good text cannot
        offset a defect, and a text is not rejected just for being short or unfamiliar.
        """
        buckets, columns = np.unique(features.buckets, return_inverse=True)
        rows, values = features.rows, features.values
        l1 = _L1_PENALTY * _sample_size_factor(features.size)
        l2 = _L2_PENALTY * _sample_size_factor(features.size)

        # The last parameter is the bias.
        parameters = np.zeros(len(buckets) + 1)
        squared_gradient_sum = np.ones(len(parameters))
        for _ in range(_TRAINING_STEPS):
            log_odds = parameters[-1] + np.bincount(
                rows, parameters[columns] * values, features.size
            )
            errors = sample_weights * (sigmoid(log_odds) - labels)
            gradient = np.append(
                np.bincount(columns, errors[rows] * values, len(parameters) - 1),
                errors.sum(),
            )
            gradient += l2 * parameters
            squared_gradient_sum += gradient**2
            step_sizes = _STEP_SIZE / np.sqrt(squared_gradient_sum)
            parameters -= step_sizes * gradient
            parameters -= np.clip(parameters, -step_sizes * l1, step_sizes * l1)
            parameters[:-1] = np.minimum(parameters[:-1], 0)
        weights = parameters[:-1]
        return cls(parameters[-1], buckets[weights != 0], weights[weights != 0])

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the probability that each row is good."""
        active_idx = np.flatnonzero(
            np.isin(features.buckets, self.buckets, kind="table")
        )
        terms = (
            self.weights[np.searchsorted(self.buckets, features.buckets[active_idx])]
            * features.values[active_idx]
        )
        return sigmoid(
            self.bias + np.bincount(features.rows[active_idx], terms, features.size)
        )


def train_scorer(examples: DataFrame, stage: Transform) -> LinearScorer:
    """Train on a materialized sample with columns ``key`` (unique), ``label``, ``trust``, ``buckets`` and ``values``.

    Feature selection runs in Spark first, keeping features whose correlation with bad labels exceeds the
    maximum expected by chance. Only the entries of the top ``MAX_FEATURES`` are collected to the driver.
    """
    label_table = examples.select("key", "label", "trust").toArrow().sort_by("key")
    keys, labels, sample_weights = (column.to_numpy() for column in label_table.columns)
    pairs = F.arrays_zip(
        F.col("buckets").alias("bucket"), F.col("values").alias("value")
    )
    entries = examples.select("key", "label", "trust", F.inline(pairs))

    z_scores = stage(_compute_z_scores(entries, labels, sample_weights))
    z_threshold = math.sqrt(2 * math.log1p(z_scores.count())) * _sample_size_factor(
        len(keys)
    )
    selected_features = (
        z_scores.filter(F.col("z") < -z_threshold)
        .orderBy("z", "bucket")
        .limit(MAX_FEATURES)
    )
    selected_entries = (
        entries.join(F.broadcast(selected_features), "bucket")
        .select("key", "bucket", "value")
        .toArrow()
    )
    selected_entries = selected_entries.sort_by(
        [("key", "ascending"), ("bucket", "ascending")]
    )
    entry_keys, buckets, values = (
        column.to_numpy() for column in selected_entries.columns
    )
    return LinearScorer.fit(
        Features(len(keys), np.searchsorted(keys, entry_keys), buckets, values),
        labels,
        sample_weights,
    )


def _sample_size_factor(num_rows: int) -> float:
    return min(num_rows / _SMALL_SAMPLE_ROWS, 1)


def _compute_z_scores(
    entries: DataFrame, labels: np.ndarray, sample_weights: np.ndarray
) -> DataFrame:
    """Compute the z-score of each bucket's sample-weighted correlation with the labels."""
    total_weight = max(float(sample_weights.sum()), 1)
    label_mean = float(sample_weights @ labels) / total_weight
    label_sum_squares = float(sample_weights @ (labels - label_mean) ** 2)
    weighted_value = F.col("trust") * F.col("value")
    value_sum_squares = (
        F.sum(weighted_value * F.col("value"))
        - F.sum(weighted_value) ** 2 / total_weight
    )
    covariance = F.sum(weighted_value * (F.col("label") - label_mean))
    z_score = covariance * F.sqrt(
        total_weight / F.greatest(value_sum_squares * label_sum_squares, F.lit(1e-9))
    )
    return entries.groupBy("bucket").agg(z_score.alias("z"))
