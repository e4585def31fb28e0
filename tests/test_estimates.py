"""Test regression fits, clustering and approximate aggregates against exact NumPy computations."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql
from tillscope import schemas
from tillscope.operators import profiles, segments
from tillscope.operators.imputation import impute_suppressed_rates
from tillscope.operators.seasonality import fit_seasonal_trend
from tillscope.queries import (
    contribution,
    contribution_sql,
    quality,
    quality_sql,
    trends,
)
from tillscope.settings import ANALYSIS_WINDOW
from tillscope.sources.tables import read_levels, read_rates

MONTHS = ANALYSIS_WINDOW.months
GAPS_SCHEMA = (
    "market_id BIGINT, state STRING, gap_2022 DOUBLE, gap_2023 DOUBLE, gap_2024 DOUBLE"
)


def exact_estimates(rates):
    """Impute rates by least squares on the full design matrix. An estimate is unique if its row is in the row space."""
    groups = defaultdict(list)
    for market, date, state, _, industry, rate in rates:
        groups[market, industry].append((("state", state), ("month", date), rate))
    for (market, industry), rows in groups.items():
        effects = sorted({effect for row in rows for effect in row[:2]})
        observed = [row for row in rows if row[2] is not None and -100 <= row[2] <= 300]
        design = np.array(
            [[effect in row for effect in effects] for row in observed], float
        )
        design = design.reshape(-1, len(effects))
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        coefficients = pseudoinverse @ [row[2] for row in observed]
        projection = pseudoinverse @ design
        for state, month in {row[:2] for row in rows} - {
            row[:2] for row in rows if row[2] is not None
        }:
            features = np.array([effect in (state, month) for effect in effects], float)
            estimate = (
                float(features @ coefficients)
                if np.allclose(features @ projection, features)
                else None
            )
            counts = [
                sum(effect in row for row in observed) for effect in (state, month)
            ]
            yield market, month[1], state[1], industry, *counts, estimate


def test_imputation_matches_least_squares_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = exact_estimates(collect_rows(read_rates(spark, data_dir)))
    assert_rows(
        contribution.fill_suppressed_rates(spark, data_dir), expected, tolerance=1e-7
    )


def test_imputation_spans_long_paths_but_not_disconnected_components(
    spark, either_route
):
    connected_rows = [
        (f"S{n}", MONTHS[n + step], n * 0.5 + step * (n % 3))
        for n in range(30)
        for step in (0, 1)
    ]
    edge_cases = [
        ("S0", MONTHS[30], None),
        ("S0", MONTHS[0], 9.0),
        ("S1", MONTHS[1], None),
        ("S2", MONTHS[9], 301.0),
        ("S2", MONTHS[9], None),
        ("island", MONTHS[33], 4.0),
        ("island", MONTHS[0], None),
        ("never rated", MONTHS[0], None),
        ("S5", MONTHS[35], None),
    ]
    rows = [
        (1, date, state, None, "Food", rate)
        for state, date, rate in connected_rows + edge_cases
    ]
    rows += [(2, "2022-01", "A", "West", "Food", None)] * 2
    result = impute_suppressed_rates(spark.createDataFrame(rows, schemas.RATES_SCHEMA))
    assert_rows(result, exact_estimates(rows), tolerance=1e-7)
    assert collect_rows(result.dropna(), "state") == [("S0",)]


def exact_trends(levels):
    series = defaultdict(lambda: defaultdict(float))
    for market, date, industry, amount in levels:
        series[market, industry][int(date[:4]) * 12 + int(date[5:])] += amount
    for key, monthly_sales in series.items():
        months = [month for month, amount in monthly_sales.items() if amount > 0]
        if len({month % 12 for month in months}) == len(months):
            yield *key, len(months), None, None
            continue
        design = np.array(
            [[month - 24_000, *np.eye(12)[month % 12]] for month in months]
        )
        log_sales = np.log([monthly_sales[month] for month in months])
        coefs = np.linalg.lstsq(design, log_sales, rcond=None)[0]
        yield *key, len(months), math.exp(12 * coefs[0]), math.exp(
            np.sqrt(np.mean((design @ coefs - log_sales) ** 2))
        )


def test_trend_fit_matches_least_squares_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = exact_trends(collect_rows(read_levels(spark, data_dir)))
    assert_rows(trends.sales_trend_fit(spark, data_dir), expected, tolerance=1e-7)


def test_trend_fit_recovers_growth_under_seasonality(spark):
    rows = [
        (1, date, "steady", 50 * 1.03 ** (n / 12) * (1 + n % 12))
        for n, date in enumerate(MONTHS)
    ]
    rows += [(1, date, "one year", 5.0 + n) for n, date in enumerate(MONTHS[:12])]
    rows += [(1, "2022-01", "no sales", 0.0), (1, "2023-01", "no sales", -4.0)]
    assert_rows(
        fit_seasonal_trend(spark.createDataFrame(rows, schemas.LEVELS_SCHEMA)),
        [
            (1, "steady", 36, 1.03, 1.0),
            (1, "one year", 12, None, None),
            (1, "no sales", 0, None, None),
        ],
        tolerance=1e-7,
    )


def clustering_cost(points, labels):
    return sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )


def best_multistart_cost(points):
    rng, costs = np.random.default_rng(1), []
    for _ in range(300):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        costs.append(clustering_cost(points, labels))
    return min(costs)


def validate_clustering(segments_df, segment_count=4):
    """Assert that the clusters have converged and are numbered in order, then return the points and labels."""
    data = np.array(
        collect_rows(segments_df, "gap_2022", "gap_2023", "gap_2024", "segment")
    )
    points = data[:, :3]
    labels = data[:, 3].astype(int) - 1
    assert set(labels) == set(range(segment_count))
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in range(segment_count)]
    )
    assert (np.diff(centroids[:, 2]) >= 0).all()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.995
    return points, labels


def test_clustering_is_close_to_multistart_kmeans_on_sample_data(spark, data_root):
    result = contribution.state_growth_segments(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        result.drop("segment"),
        contribution_sql.YEARLY_GROWTH_GAPS,
        data_root / "sf0.01",
    )
    points, labels = validate_clustering(result)
    assert clustering_cost(points, labels) <= 1.02 * best_multistart_cost(points)


def test_clustering_matches_exhaustive_search_on_small_input(spark):
    rng = random.Random(4)
    rows = [(1, f"S{n}", *(rng.uniform(-5, 5) for _ in range(3))) for n in range(7)]
    points, labels = validate_clustering(
        segments.cluster_states_by_growth(spark.createDataFrame(rows, GAPS_SCHEMA))
    )
    assignments = (
        np.array((0, *assignment))
        for assignment in itertools.product(range(4), repeat=6)
    )
    assert clustering_cost(points, labels) == pytest.approx(
        min(clustering_cost(points, a) for a in assignments)
    )


def test_clustering_isolates_outlier_when_input_exceeds_grid_size(spark):
    rng = np.random.default_rng(2)
    clusters = [rng.normal(centroid, 0.2, (10_000, 3)) for centroid in (-2, 0, 2)]
    rows = [
        (1, "S", *point) for point in np.vstack([*clusters, [[390, 390, 390]]]).tolist()
    ]
    _, labels = validate_clustering(
        segments.cluster_states_by_growth(spark.createDataFrame(rows, GAPS_SCHEMA))
    )
    assert np.bincount(labels).tolist() == [10_000, 10_000, 10_000, 1]


def test_segment_count_does_not_exceed_distinct_points(spark):
    rows = [
        (1, "A", 1.0, 1.0, 1.0),
        (1, "B", 1.0, 1.0, 1.0),
        (2, "A", 1.0, 1.0, 1.000000001),
    ]
    validate_clustering(
        segments.cluster_states_by_growth(spark.createDataFrame(rows, GAPS_SCHEMA)),
        segment_count=2,
    )
    assert segments.cluster_states_by_growth(
        spark.createDataFrame([], GAPS_SCHEMA)
    ).isEmpty()


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    sql = "SELECT market_id, industry, list(yoy_pct) FROM state_rates WHERE yoy_pct IS NOT NULL GROUP BY ALL"
    groups = {
        (market, industry): np.sort(rates)
        for market, industry, rates in run_sql(sql, data_dir)[1]
    }
    profile = collect_rows(quality.approx_rate_quantiles(spark, str(data_dir)))
    assert len(profile) == len(groups)
    for market, industry, count, min_rate, max_rate, *estimates in profile:
        rates = groups[market, industry]
        assert (count, min_rate, max_rate) == (len(rates), rates[0], rates[-1])
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            ranks = np.flatnonzero(rates == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact = run_sql(quality_sql.EXACT_REPORTING_COVERAGE, data_dir)[1]
    estimated = collect_rows(quality.approx_distinct_profile(spark, str(data_dir)))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_approx_distinct_count_is_zero_when_no_rows_match(spark):
    rates = spark.createDataFrame(
        [(1, "2022-01", "A", None, "Food", -1.0)] * 2, schemas.RATES_SCHEMA
    )
    assert_rows(
        profiles.estimate_reporting_coverage(rates), [(2022, "Food", 2, 1, 1, 0, 0)]
    )
