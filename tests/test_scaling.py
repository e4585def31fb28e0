"""Tests that shuffle and write volumes stay close to the input size and that rows per task are bounded."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import make_revision, table
from tests.plans import count_shuffled_rows, collect_shuffle_metrics
from tests.support import assert_matches_sql, assert_rows
from tillscope import schemas, skew
from tillscope.operators import dashboards, imputation, revisions, weighting
from tillscope.plans import facts, marts, refresh, sql_marts
from tillscope.queries import (
    concentration,
    concentration_sql,
    contribution,
    contribution_sql,
    publishing_sql,
)
from tillscope.sinks import publish
from tillscope.sources.tables import read_rates
from tillscope.storage import materialize

MONTHS, STATES, INDUSTRIES = 10, 200, 6
ROWS = MONTHS * STATES * INDUSTRIES


@pytest.fixture(scope="module")
def rates(spark):
    """A synthetic market with a rate for every month, state and industry."""
    rates_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "1L AS market_id",
        f"format_string('2024-%02d', id div {STATES * INDUSTRIES} + 1) AS date",
        f"concat('S', id div {INDUSTRIES} % {STATES}) AS state",
        "'West' AS region",
        f"concat('I', id % {INDUSTRIES}) AS industry",
        "double(id % 17 - 5) AS yoy_pct",
    )
    return materialize(rates_df)


@pytest.fixture(autouse=True)
def nothing_looks_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_sql_mart_shuffles_non_skewed_market_once(spark, rates):
    sql = sql_marts.read_registry(sql_marts.STANDARD_SQL_DIR)[
        schemas.CONTRIBUTION_MART_NAME
    ]
    assert ROWS < count_shuffled_rows(spark.sql(sql, rates=rates)) < 2 * ROWS


def test_sql_mart_matches_reference_for_skewed_markets(spark, odd_folder):
    sql = sql_marts.read_registry(sql_marts.STANDARD_SQL_DIR)[
        schemas.CONTRIBUTION_MART_NAME
    ]
    assert "> 250000" in sql
    mart_df = spark.sql(
        sql.replace("> 250000", "> 4"), rates=read_rates(spark, str(odd_folder))
    )
    assert_matches_sql(mart_df, publishing_sql.CONTRIBUTION_MART, odd_folder)


@pytest.mark.parametrize("write", [publish.publish_table, publish.publish_in_order])
def test_large_table_csv_is_gzipped(spark, rates, tmp_path, configure, write):
    configure(publish.MAX_PLAIN_CSV_ROWS_SETTING, ROWS - 1)
    write(rates, tmp_path, "rates")
    headers = {
        gzip.decompress(part.read_bytes()).split()[0]
        for part in (tmp_path / "rates.csv").glob("part-*")
    }
    assert headers == {b"market_id,date,state,region,industry,yoy_pct"}
    assert_rows(
        publish.read_csv(spark, tmp_path, "rates", schemas.RATES_SCHEMA),
        rates,
        tolerance=0,
    )


@pytest.fixture
def shares(spark, rates):
    return weighting.compute_weighted_contribution(
        rates, table(spark, "state_sales", [(1, 2023, "S1", "I1", 5.0)])
    )


def test_weighted_concentration_shuffles_rates_once(shares):
    assert (
        ROWS
        <= count_shuffled_rows(weighting.compute_weighted_concentration(shares))
        < 1.2 * ROWS
    )


def test_weighted_concentration_matches_sql_with_and_without_skew(
    spark, odd_folder, either_route
):
    result_df = concentration.weighted_concentration(spark, str(odd_folder))
    assert_matches_sql(result_df, concentration_sql.WEIGHTED_CONCENTRATION, odd_folder)


def test_weighted_shares_shuffle_once_without_materializing(rates, shares):
    assert shares.inputFiles() == rates.inputFiles()
    assert count_shuffled_rows(shares) == ROWS + 1


def test_weighted_shares_match_sql_with_and_without_skew(
    spark, odd_folder, either_route
):
    result_df = contribution.weighted_contribution(spark, str(odd_folder))
    assert_matches_sql(result_df, contribution_sql.WEIGHTED_SHARES, odd_folder)


def test_state_series_partition_count_scales_with_row_count(
    rates, configure, monkeypatch, either_route
):
    configure(skew.PARTITION_ROWS_SETTING, ROWS // 20)
    captured_dfs = []
    monkeypatch.setattr(
        imputation, "materialize", lambda df: captured_dfs.append(df) or df
    )
    imputation.impute_suppressed_rates(rates)
    row_count, partition_count = max(collect_shuffle_metrics(captured_dfs[-1]))
    assert row_count == ROWS and partition_count >= 20


@pytest.fixture
def feed(spark):
    return table(
        spark,
        "rate_revisions",
        [make_revision(1, 1, "2024-03", "S1", "West", "I1", 9.0)],
    )


def test_reading_refreshed_mart_avoids_full_shuffle(rates, feed, tmp_path):
    refreshed_df = refresh.refresh_contribution_mart(rates, feed, str(tmp_path))
    assert count_shuffled_rows(refreshed_df) < STATES
    assert refreshed_df.count() == STATES * (INDUSTRIES + 1)


def test_skew_join_excludes_state_from_hash(rates):
    joined_df = skew.skew_join(rates, rates.select(*schemas.RATE_KEY), schemas.RATE_KEY)
    hash_exprs = re.findall(
        r"xxhash64\(.*?, 42\)",
        joined_df._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert hash_exprs and not any("state" in expr for expr in hash_exprs)


@pytest.fixture
def views(spark, configure):
    """Dashboard views of a single month and industry, too many to broadcast with one row per view."""
    configure(skew.MAX_TASK_ROWS_SETTING, 4)
    return table(
        spark,
        "dashboard_views",
        [(view_id, 1, "2024-03", "2024-03", None, "I1") for view_id in range(5)],
    )


def test_breakdown_charts_shuffle_only_selected_industries(rates, views):
    assert (
        max(collect_shuffle_metrics(dashboards.breakdown_charts(rates, views)))[0]
        <= STATES
    )


def test_release_snapshots_shuffle_only_revised_months(rates, feed):
    for fact_df in (
        revisions.build_release_snapshots(rates, feed),
        revisions.get_rates_as_of_release(rates, feed, "2024-06"),
    ):
        assert count_shuffled_rows(fact_df) < 1.1 * ROWS / MONTHS
        assert_rows(fact_df.groupBy("revision_id").count(), [(None, ROWS - 1), (1, 1)])


def test_merged_fact_shuffles_only_revised_months(rates, feed, tmp_path):
    merged_df = refresh.merge_rate_revisions(rates, feed, str(tmp_path))
    assert count_shuffled_rows(merged_df) < 1.1 * ROWS / MONTHS
    assert_rows(merged_df.groupBy("revision_id").count(), [(None, ROWS - 1), (1, 1)])


def test_risk_sheets_shuffle_only_selected_industries(rates, views):
    assert (
        max(collect_shuffle_metrics(dashboards.build_risk_sheets(rates, views)))[0]
        <= STATES
    )


def test_large_mart_is_gzipped_and_sorted(rates, tmp_path, configure):
    configure(publish.MAX_PLAIN_CSV_ROWS_SETTING, ROWS)
    configure(skew.PARTITION_ROWS_SETTING, ROWS // 20)
    marts.publish_contribution_mart(rates, tmp_path)
    parts = sorted((tmp_path / f"{schemas.CONTRIBUTION_MART_NAME}.csv").glob("part-*"))
    rows = [
        line.split(b",")
        for part in parts
        for line in gzip.decompress(part.read_bytes()).splitlines()[1:]
    ]
    keys = [(date, industry, state) for _, date, _, state, industry, *_ in rows]
    assert len(parts) >= 20
    assert keys == sorted(keys) and len(keys) == ROWS + MONTHS * STATES


def test_slices_shuffle_only_selected_industries(spark, rates, configure):
    configure(skew.MAX_TASK_ROWS_SETTING, STATES * INDUSTRIES)
    view_rows = [
        (view_id, 1, None, None, None, "Absent" if view_id else "I1")
        for view_id in range(130)
    ]
    slices_df = dashboards.contribution_slices(
        rates, table(spark, "dashboard_views", view_rows)
    )
    assert (
        max(collect_shuffle_metrics(slices_df))[0]
        == slices_df.count()
        == MONTHS * STATES
    )


def test_rates_fact_sort_partitions_are_sized_by_row_count(spark, tmp_path, configure):
    configure(skew.PARTITION_ROWS_SETTING, 120)
    header = ",".join(["state,naics", *(f"2022{month:02}" for month in range(1, 13))])
    lines = [f"S{state},445" + ",1" * 12 for state in range(STATES)]
    files_df = table(
        spark,
        "rate_files",
        [
            (
                1,
                1,
                "a.csv",
                builders.BASE_TIMESTAMP,
                "\n".join([header, *lines]).encode(),
            )
        ],
    )
    states_df = table(
        spark,
        "state_region_map",
        [(1, f"S{state}", None, "West", None, None) for state in range(STATES)],
    )
    published_df = facts.publish_rates_fact(
        files_df, builders.crosswalk(spark), states_df, str(tmp_path)
    )
    rows_per_file = [
        row["count"]
        for row in published_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 12 * STATES and max(rows_per_file) <= 2 * 120


def test_state_maps_shuffle_only_selected_industries(rates, views):
    maps_df = dashboards.build_state_maps(rates, views)
    assert max(collect_shuffle_metrics(maps_df))[0] <= STATES
    assert maps_df.count() == views.count() * STATES


@pytest.fixture
def overall_view(spark, configure):
    """A view of all months and industries, with Spark configured to spread the means over many partitions."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return table(spark, "dashboard_views", [(1, 1, None, None, None, None)])


def test_breakdown_charts_reuse_means_and_shuffle_once_per_chart(rates, overall_view):
    assert (
        count_shuffled_rows(dashboards.breakdown_charts(rates, overall_view))
        < 3.1 * MONTHS * STATES
    )


@pytest.fixture
def long_views(spark, configure):
    """Views of one industry over all months, too large to broadcast if exploded to one row per month."""
    configure(skew.MAX_TASK_ROWS_SETTING, STATES * INDUSTRIES)
    return table(
        spark,
        "dashboard_views",
        [(view_id, 1, None, None, None, "I1") for view_id in range(2 * STATES)],
    )


@pytest.mark.parametrize(
    "serve", [dashboards.breakdown_charts, dashboards.contribution_slices]
)
def test_views_are_not_shuffled_per_month(rates, long_views, serve):
    assert max(collect_shuffle_metrics(serve(rates, long_views)))[0] <= MONTHS * STATES


@pytest.fixture
def stored_trends(monkeypatch):
    """Capture the share trend DataFrames that the risk sheets materialize, so their plans can be inspected."""
    trend_dfs = []

    def spy_materialize(df):
        if "top5_share_pct" in df.columns:
            trend_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(dashboards, "materialize", spy_materialize)
    return trend_dfs


def test_risk_trend_shuffles_means_once(rates, overall_view, stored_trends):
    dashboards.build_risk_sheets(rates, overall_view)
    assert count_shuffled_rows(stored_trends[0]) < 2.05 * MONTHS * STATES
    # One shuffle computes the state means and one ranks them. All others have at most one row per month.
    assert [
        count
        for count, _ in collect_shuffle_metrics(stored_trends[0])
        if count > MONTHS
    ] == [MONTHS * STATES] * 2


def test_risk_trend_does_not_shuffle_views_per_month(rates, long_views, stored_trends):
    dashboards.build_risk_sheets(rates, long_views)
    assert max(collect_shuffle_metrics(stored_trends[0]))[0] <= MONTHS * STATES
