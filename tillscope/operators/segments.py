"""Cluster states across all markets by their yearly growth relative to their own market.

Clustering uses k-means. A single run can converge to a poor local optimum, so multiple runs are initialized
and iterated together: each iteration is one aggregation over the states for all runs, and only centroids
are collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillscope.functions.columns import constant
from tillscope.functions.months import year_of
from tillscope.functions.numbers import round_stable
from tillscope.schemas import MARKET_STATE_KEY
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.skew import skew_join
from tillscope.storage import materialize

_NUM_RUNS = 24
# A run has converged when at most this fraction of states is closer to another cluster's centroid.
_MISPLACED_FRACTION = 0.005
# A run is pruned if this many more iterations at its latest rate of improvement would not make it the best.
_MAX_STALLED_ITERATIONS = 10

_CENTROIDS_TYPE = "ARRAY<ARRAY<DOUBLE>>"


@dataclass(frozen=True)
class _KMeansRun:
    """State of one k-means run. ``centres`` are the means of the clusters assigned by the ``previous`` centroids."""

    centres: list[list[float]]
    previous: list[list[float]] | None = None
    cost: float = math.inf
    gain: float = math.inf
    has_settled: bool = False


def compute_yearly_growth_gaps(
    rates: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Compute ``gap_YYYY``, a state's mean valid rate minus its market's, for states with valid rates in every year."""
    valid_rates = rates.filter(
        valid_range.contains(F.col("yoy_pct")) & window.contains(F.col("date"))
    )
    rate_by_year = {
        year: F.when(year_of("date") == year, F.col("yoy_pct")) for year in window.years
    }
    state_totals = valid_rates.groupBy(*MARKET_STATE_KEY).agg(
        *[F.sum(rate).alias(f"sum_{year}") for year, rate in rate_by_year.items()],
        *[F.count(rate).alias(f"count_{year}") for year, rate in rate_by_year.items()],
    )
    market_means = state_totals.groupBy("market_id").agg(
        *[
            F.try_divide(F.sum(f"sum_{year}"), F.sum(f"count_{year}")).alias(
                f"mean_{year}"
            )
            for year in rate_by_year
        ]
    )
    gaps = [
        round_stable(
            F.try_divide(f"sum_{year}", f"count_{year}") - F.col(f"mean_{year}")
        ).alias(f"gap_{year}")
        for year in rate_by_year
    ]
    return (
        skew_join(state_totals, market_means, ["market_id"])
        .select(*MARKET_STATE_KEY, *gaps)
        .dropna()
    )


def cluster_states_by_growth(
    gaps: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` to each row of :func:`compute_yearly_growth_gaps`.

    Segments are numbered from 1 in order of their mean gap in the final year. There are ``num_clusters``
    segments, capped at the number of distinct points.
    """
    points = materialize(gaps)
    feature_cols = [name for name in gaps.columns if name.startswith("gap_")]
    runs = _init_centroids(points, feature_cols, num_clusters, seed)
    if not runs:
        return points.withColumn("segment", F.lit(None).cast("int"))
    while active_runs := [run for run in runs if not run.has_settled]:
        runs = [run for run in runs if run.has_settled] + _run_lloyd_iteration(
            points, feature_cols, active_runs
        )
        min_cost = min(run.cost for run in runs)
        runs = [
            run
            for run in runs
            if run.cost - _MAX_STALLED_ITERATIONS * run.gain <= min_cost
        ]
    best_run = min(runs, key=lambda run: run.cost)
    segment_ids = (
        np.argsort(
            np.argsort([centroid[-1] for centroid in best_run.centres], kind="stable")
        )
        + 1
    )
    segment = F.get(
        F.lit(segment_ids.tolist()),
        _nearest_centroid(feature_cols, "centres", len(segment_ids))["centre"],
    )
    with_centroids = points.withColumn(
        "centres", constant(best_run.previous, _CENTROIDS_TYPE)
    )
    return with_centroids.select(*gaps.columns, segment.alias("segment"))


def _init_centroids(
    points: DataFrame, feature_cols: list[str], num_clusters: int, seed: int
) -> list[_KMeansRun]:
    """Initialize each run with k-means++, sampling points weighted by squared distance to the nearest centroid."""
    runs = [_KMeansRun([]) for _ in range(_NUM_RUNS)]
    for num_chosen in range(num_clusters):
        weight = (
            _nearest_centroid(feature_cols, "centres", num_chosen)["distance"]
            if num_chosen
            else F.lit(1.0)
        )
        # Weighted sampling: draw an exponential variate per point with its weight as the rate, then take the minimum.
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(*points.columns, "start", F.lit([seed, num_chosen])), 11
            )
            + 0.5
        ) / 2**53
        candidates = _replicate_points_per_run(points, runs).withColumn(
            "wait", F.try_divide(-F.log(uniform), weight)
        )
        samples = (
            candidates.dropna(subset="wait")
            .groupBy("start")
            .agg(*[F.min_by(feature, "wait") for feature in feature_cols])
            .collect()
        )
        if not samples:
            break
        runs = [
            _KMeansRun([*runs[run_index].centres, point])
            for run_index, *point in sorted(samples)
        ]
    return [run for run in runs if run.centres]


def _run_lloyd_iteration(
    points: DataFrame, feature_cols: list[str], runs: list[_KMeansRun]
) -> list[_KMeansRun]:
    """Perform one iteration of Lloyd's algorithm for all runs."""
    nearest, previous_nearest = (
        _nearest_centroid(feature_cols, name, len(runs[0].centres))
        for name in ("centres", "previous")
    )
    clusters = (
        _replicate_points_per_run(points, runs)
        .select(
            *feature_cols,
            "start",
            nearest.alias("nearest"),
            previous_nearest["centre"].alias("before"),
        )
        .groupBy("start", "nearest.centre")
        .agg(
            F.array(*[F.avg(feature) for feature in feature_cols]).alias("mean"),
            F.count("*").alias("size"),
            F.sum("nearest.distance").alias("cost"),
            F.count_if(F.col("nearest.centre") != F.col("before")).alias("arrivals"),
        )
        .collect()
    )
    return [
        _update_centroids(
            points,
            feature_cols,
            run,
            sorted(cluster for cluster in clusters if cluster.start == run_index),
        )
        for run_index, run in enumerate(runs)
    ]


def _update_centroids(
    points: DataFrame, feature_cols: list[str], run: _KMeansRun, clusters: list[Row]
) -> _KMeansRun:
    centroids = [cluster.mean for cluster in clusters]
    cost = sum(cluster.cost for cluster in clusters)
    if len(centroids) == len(run.centres):
        reassigned_fraction = sum(cluster.arrivals for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        has_converged = (
            run.previous is not None and reassigned_fraction <= _MISPLACED_FRACTION
        )
        return _KMeansRun(
            centroids, run.centres, cost, max(run.cost - cost, 0), has_converged
        )
    # Reinitialize each empty cluster at the point farthest from its nearest centroid.
    while len(centroids) < len(run.centres):
        distance = _nearest_centroid(feature_cols, "centres", len(centroids))[
            "distance"
        ]
        centroids.append(
            list(
                _replicate_points_per_run(points, [_KMeansRun(centroids)])
                .orderBy(distance.desc(), *feature_cols)
                .select(*feature_cols)
                .first()
            )
        )
    return _KMeansRun(centroids, cost=cost)


def _replicate_points_per_run(points: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    """Replicate each point once per run, adding that run's index and centroids."""
    run_records = [
        {"start": run_index, "centres": run.centres, "previous": run.previous}
        for run_index, run in enumerate(runs)
    ]
    data_type = f"ARRAY<STRUCT<start INT, centres {_CENTROIDS_TYPE}, previous {_CENTROIDS_TYPE}>>"
    return points.select("*", F.inline(constant(run_records, data_type)))


def _nearest_centroid(
    feature_cols: list[str], centroids_col: str, num_centroids: int
) -> Column:
    """Return the squared ``distance`` and index (``centre``) of the nearest centroid in ``centroids_col``."""

    def build_distance_sql(centroid_index: int) -> str:
        distance = " + ".join(
            f"pow({feature} - {centroids_col}[{centroid_index}][{i}], 2)"
            for i, feature in enumerate(feature_cols)
        )
        return f"struct({distance} AS distance, {centroid_index} AS centre)"

    return F.array_min(
        F.array(
            *[
                F.expr(build_distance_sql(centroid_index))
                for centroid_index in range(num_centroids)
            ]
        )
    )
