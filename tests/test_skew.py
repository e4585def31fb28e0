"""Tests that skew handling matches standard window results and that query plans remain scalable."""

import itertools
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_revision, table
from tests.support import assert_rows, collect_rows
from tillscope import skew
from tillscope.operators import contribution
from tillscope.operators.order_lines import OrderTables, build_levels_from_orders
from tillscope.operators.revisions import build_rate_history
from tillscope.queries import (
    concentration,
    dashboards,
    orders,
    preparation,
    quality,
    steps,
)
from tillscope.sources.tables import read_rates, read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 5)),
        min_size=15,
        max_size=40,
    ),
    task_rows=st.integers(1, 9),
)
def test_skew_safe_window_matches_python_reference(spark, configure, rows, task_rows):
    expected = []
    for market, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        values = [value for _, value in group]
        padded = [None] * 4 + values + [None]
        for i, value in enumerate(values):
            sums = sum(values[: i + 1]), sum(values)
            expected.append(
                (market, value, i + 1, padded[i], padded[i + 5], values[0], *sums)
            )

    configure(skew.MAX_TASK_ROWS_SETTING, task_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    window = skew.SkewSafeWindow(
        keys=["market_id"],
        order=["value"],
        lags={"fourth_before": ("value", 4), "next": ("value", -1)},
        firsts={"first": "value"},
        running_sums={"so_far": "value"},
        totals={"total": "value"},
    )
    df = spark.createDataFrame(rows, "market_id BIGINT, value BIGINT")
    assert_rows(window.add_to(df, df.select("market_id")), expected)


@pytest.fixture
def three_markets(spark, configure):
    configure(skew.MAX_TASK_ROWS_SETTING, 2)
    return spark.createDataFrame(
        [(1,)] * 2 + [(2,)] * 3 + [(3,)] * 3, "market_id BIGINT"
    )


@pytest.mark.parametrize("hot_count", [0, 2, 1_500])
def test_skew_handling_applies_only_to_oversized_markets(spark, configure, hot_count):
    configure(skew.MAX_TASK_ROWS_SETTING, 2)
    markets_df = spark.range(2_000).toDF("market_id")
    input_df = markets_df.union(markets_df).union(
        markets_df.where(F.col("market_id") < hot_count)
    )
    skewed_df = skew.transform_by_market_skew(
        input_df, input_df, ordinary=lambda df: df.limit(0), hot=lambda df: df
    )
    assert_rows(skewed_df, [(market,) for market in range(hot_count)] * 3)
    assert_rows(
        skew.transform_by_market_skew(input_df, input_df, lambda df: df, lambda df: df),
        input_df,
    )


def test_rate_history_skips_skew_handling_for_many_keys_in_one_month(spark, configure):
    configure(skew.MAX_TASK_ROWS_SETTING, 3)
    revision_rows = [
        make_revision(i, 1, "2024-05", f"S{i}", None, "Food", 1.0) for i in range(20)
    ]
    assert "Union" not in get_executed_plan(
        build_rate_history(table(spark, "rate_revisions", revision_rows))
    )


def test_scan_is_repartitioned_for_one_small_file_but_not_many_files(
    spark, data_root, tmp_path
):
    assert "Exchange" in get_executed_plan(
        skew.repartition_small_scan(
            read_table(spark, data_root / "sf0.1", "level_files"), "file_id"
        )
    )
    file_count = 2 * spark.sparkContext.defaultParallelism
    spark.range(file_count, numPartitions=file_count).write.parquet(
        str(tmp_path / "many.parquet")
    )
    assert "Exchange" not in get_executed_plan(
        skew.repartition_small_scan(read_table(spark, tmp_path, "many"), "id")
    )


def test_broadcasts_only_when_row_count_is_within_limit(three_markets):
    for row_count, strategy in {2: "BroadcastHashJoin", 3: "SortMergeJoin"}.items():
        right_df = skew.broadcast_if_small(three_markets.limit(row_count))
        assert strategy in get_executed_plan(three_markets.join(right_df, "market_id"))


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS market_id", "id"
    )
    joined_df = skew.skew_join(
        skewed_df, skewed_df.groupBy("market_id").count(), ["market_id"]
    )
    sums_df = joined_df.groupBy("market_id").agg(F.sum(F.col("id") / F.col("count")))
    assert len(sums_df.collect()) == 3_000
    assert "skew=true" in get_executed_plan(sums_df)


def test_oversized_peer_group_is_split_across_partitions(spark, configure):
    configure(skew.MAX_TASK_ROWS_SETTING, 1_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rates_df = spark.range(40_000).selectExpr(
        "1L AS market_id",
        "'2024-12' AS date",
        "string(id) AS state",
        "'West' AS region",
        "'Food' AS industry",
    )
    mart_df = contribution.build_contribution_mart(
        rates_df.withColumn("yoy_pct", F.lit(1.0)), in_order=True
    )
    partition_sizes = collect_rows(
        mart_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in partition_sizes) == 80_000
    assert max(partition_sizes)[0] < 30_000


@pytest.mark.parametrize(
    "query",
    [
        concentration.top_n_per_month,
        concentration.top_n_share_trend,
        concentration.concentration_snapshot,
        concentration.driver_persistence,
        concentration.tier_transitions,
        quality.violation_sample,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_root, query):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(query(spark, str(data_root / "sf0.001"))),
    )


@pytest.mark.parametrize(
    "query",
    [preparation.mean_rates, preparation.double_count_audit, quality.quality_gate],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(spark, data_root, query):
    plan = get_executed_plan(query(spark, str(data_root / "sf0.001")))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_filters_are_pushed_down_to_scan(spark, data_root, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    data_dir = str(data_root / "sf0.001")
    order_tables = OrderTables(
        *[read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")]
    )
    assert "GreaterThanOrEqual(o_orderdate" in get_executed_plan(
        build_levels_from_orders(order_tables, orders.ORDER_WINDOW)
    )
    assert "Or(LessThan(yoy_pct,-100.0)" in get_executed_plan(
        quality.out_of_range_rows(spark, data_dir)
    )


def test_published_contribution_mart_shuffles_rows_once(spark, data_root):
    plan = get_executed_plan(
        contribution.build_contribution_mart(
            read_rates(spark, str(data_root / "sf0.001")), in_order=True
        )
    )
    assert re.findall(r"Exchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert plan.count("Window [") == 2


@pytest.mark.parametrize(
    "query",
    [
        dashboards.dashboard_slice,
        dashboards.state_growth_map,
        steps.latest_month,
        concentration.concentration_snapshot,
    ],
)
def test_month_filter_is_pushed_down_to_every_fact_scan(
    spark, data_root, configure, query
):
    configure("spark.sql.maxMetadataStringLength", 5000)
    scans = re.findall(
        r"FileScan .*state_rates.*",
        get_executed_plan(query(spark, str(data_root / "sf0.001"))),
    )
    assert scans and all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(date,", scan) for scan in scans
    )


def test_slice_is_filtered_before_industry_rollup(spark, data_root):
    slices_df = dashboards.dashboard_slice(spark, str(data_root / "sf0.001"))
    plan = slices_df._jdf.queryExecution().optimizedPlan().toString()
    rollup_subplan = plan[plan.index("avg(yoy_pct") :]
    assert rollup_subplan.index("LeftSemi") < rollup_subplan.index("Relation")
