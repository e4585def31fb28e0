"""Tests for shares, trends and revisions against hand-calculated results, covering ties, nulls and gaps."""

from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from tests.builders import BASE_TIMESTAMP, make_revision, table
from tests.support import assert_rows
from tillscope.operators import (
    concentration,
    contribution,
    kpis,
    revisions,
    seasonality,
    trends,
    weighting,
)
from tillscope.queries import orders
from tillscope.schemas import RATE_KEY

ALL_INDUSTRIES = "All Industries"


@pytest.fixture
def rates(spark):
    """Rates where positive growth in December totals 20 points each for Food and Motor. November has none."""
    food = [
        ("A", "West", 6),
        ("B", "West", 4),
        ("C", "East", 3),
        ("D", "East", 2),
        ("E", None, 2),
        ("F", None, 2),
    ]
    food += [("G", "East", 1), ("H", "East", 0), ("I", "West", -5), ("J", "West", None)]
    rows = [("2024-12", state, region, "Food", rate) for state, region, rate in food]
    rows += [("2024-12", "A", "West", "Motor", 10)] * 2 + [
        ("2024-11", "A", "West", "Food", -1)
    ]
    rows += [("2024-07", "C", "East", "Food", 4), ("2024-06", "C", "East", "Food", 9)]
    return table(
        spark,
        "state_rates",
        [(1, *row[:-1], None if row[-1] is None else float(row[-1])) for row in rows],
    )


def filter_december_food(df):
    return df.filter("date = '2024-12' AND industry = 'Food'").drop(
        "market_id", "date", "industry"
    )


def make_levels_df(spark, rows):
    return table(
        spark,
        "national_levels",
        [(1, date, industry, float(amount)) for date, industry, amount in rows],
    )


def test_tie_at_fifth_rank_is_split_between_top5_and_rest(rates):
    buckets_df = concentration.top5_vs_rest(rates)
    assert_rows(
        filter_december_food(buckets_df), [("Top5", 5, 5, 0.85), ("Rest", 5, 2, 0.15)]
    )
    assert_rows(
        buckets_df.filter("date = '2024-11'").select("bucket", "share"),
        [("Top5", None)] * 2,
    )


@pytest.mark.parametrize("huge", [1e9, 1e17])
def test_dependency_ratio_preserves_precision_with_extreme_outlier(spark, huge):
    rows = [
        (1, "2024-12", f"S{i}", None, "Food", rate)
        for i, rate in enumerate([huge, 9.0, 8.0, 7.0, 6.0, 0.3, 0.1])
    ]
    result_df = concentration.dependency_ratio(table(spark, "state_rates", rows))
    assert_rows(
        result_df,
        [(1, "2024-12", 7, huge + 30, 0.4, (huge + 30) / 0.4)],
        tolerance=1e-12,
    )


def test_snapshot_breaks_ties_by_state_name(rates):
    shares = [30, 20, 15, 10, 10, 10, 5, 0, 0, 0]
    expected = zip(
        range(1, 11),
        "ABCDEFGHIJ",
        shares,
        accumulate(shares),
        ["Top5"] * 5 + ["Top10"] * 5,
    )
    assert_rows(
        filter_december_food(concentration.latest_leaders(rates)).drop("region"),
        expected,
    )


def test_shares_by_region_industry_and_state(rates):
    assert_rows(
        filter_december_food(contribution.compute_shares_by_region(rates)),
        [("West", 4, 10, 0.5), ("East", 4, 6, 0.3), (None, 2, 4, 0.2)],
    )
    industries_df = (
        contribution.compute_shares_by_industry(rates)
        .filter("date >= '2024-11'")
        .select("industry", "pos_yoy", "share")
    )
    assert_rows(
        industries_df, [("Food", 20, 0.5), ("Motor", 20, 0.5), ("Food", 0, None)]
    )
    members_df = contribution.compute_shares_by_dimension(rates).filter(
        "date = '2024-12' AND (member IN ('A', 'West') OR member IS NULL)"
    )
    assert_rows(
        members_df.select("dimension", "member", "share"),
        [("state", "A", 0.65), ("region", "West", 0.75), ("region", None, 0.1)],
    )


def test_half_year_shares_aggregate_months_and_rank_ties_equally(rates):
    result_df = (
        contribution.compute_shares_by_half_year(rates)
        .filter("industry = 'Food'")
        .select("period", "region", "share", "region_rank")
    )
    second_half = [
        ("2024-H2", "West", 10 / 24, 1),
        ("2024-H2", "East", 10 / 24, 1),
        ("2024-H2", None, 4 / 24, 3),
    ]
    assert_rows(result_df, [("2024-H1", "East", 1, 1), *second_half])


def test_top_industry_breaks_ties_by_name_and_is_null_without_growth(rates):
    result_df = contribution.get_top_industry(rates).filter("date >= '2024-11'")
    assert_rows(
        result_df, [(1, "2024-12", "Food", 50, 2), (1, "2024-11", None, None, 1)]
    )


def test_growth_breadth_excludes_null_rates(rates):
    assert_rows(
        filter_december_food(contribution.compute_growth_breadth(rates)),
        [(7, 1, 1, 1, 700 / 9, 20, 5, 20)],
    )


def test_weights_use_prior_year_sales_and_declines_offset_overall_growth(spark):
    growth = [
        ("A", "Food", 10.0),
        ("B", "Food", 30.0),
        ("C", "Food", 10.0),
        ("B", "Motor", -20.0),
    ]
    sales = [(2023, "A", "Food", 900.0)] * 2 + [
        (2023, "B", "Food", 100.0),
        (2023, "B", "Motor", 200.0),
    ]
    sales += [(2023, "C", "Food", 0.0), (2024, "C", "Food", 500.0)]
    result_df = weighting.compute_weighted_contribution(
        table(
            spark,
            "state_rates",
            [
                (1, "2024-03", state, None, industry, rate)
                for state, industry, rate in growth
            ],
        ),
        table(spark, "state_sales", [(1, *row) for row in sales]),
    )
    assert_rows(
        result_df.drop("market_id", "date"),
        [
            ("A", "Food", 900, 90, 0.75, 0.2, 55),
            ("B", "Food", 100, 30, 0.25, 0.6, -35),
            ("C", "Food", None, None, 0, 0.2, -20),
            ("B", "Motor", 200, -40, None, None, None),
            ("A", ALL_INDUSTRIES, 900, 90, 1, 0.4, 60),
            ("B", ALL_INDUSTRIES, 300, -10, 0, 0.2, -20),
            ("C", ALL_INDUSTRIES, None, None, 0, 0.4, -40),
        ],
    )


def test_weighted_and_unweighted_concentration_rank_top5_independently(spark):
    # G has the lowest rate but the largest gain; H has no weight. Gains are 6 x 10 + 40; rates are 6 x 10 + 5 + 15.
    growth = [(state, "Food", 10.0) for state in "ABCDEF"] + [
        ("G", "Food", 5.0),
        ("H", "Food", 15.0),
    ]
    growth += [
        ("A", "Motor", -1.0),
        ("B", "Motor", None),
        ("A", "Toys", 2.0),
        ("A", "Toys", 2.0),
    ]
    sales = [(state, "Food", 100.0) for state in "ABCDEF"] + [
        ("G", "Food", 800.0),
        ("A", "Motor", 50.0),
    ]
    shares_df = weighting.compute_weighted_contribution(
        table(
            spark,
            "state_rates",
            [
                (1, "2024-03", state, None, industry, rate)
                for state, industry, rate in growth
            ],
        ),
        table(spark, "state_sales", [(1, 2023, *row) for row in sales]),
    )
    result_df = weighting.compute_weighted_concentration(shares_df)
    assert_rows(
        result_df.filter(result_df.industry != ALL_INDUSTRIES).drop(
            "market_id", "date"
        ),
        [
            ("Food", 8, 7, 0.22, 850 / 80**2, 80, 68.75, 11.25),
            ("Motor", 2, 1, None, None, None, None, None),
            ("Toys", 1, 0, None, 1, None, 100, None),
        ],
    )
    assert weighting.compute_weighted_concentration(shares_df.limit(0)).isEmpty()


def test_bias_compares_first_reported_rate_with_current_rate(spark):
    def make_version(revision_id, state, rate, industry="Food", **kwargs):
        return make_revision(
            revision_id, 1, "2024-03", state, None, industry, rate, **kwargs
        )

    revised_up = [
        make_version(3, "A", -1.0),
        make_version(2, "A", 50.0, released=1),
        make_version(1, "A", 3.0, released=2),
    ]
    revised_down_with_tie = [
        make_version(4, "B", None),
        make_version(6, "B", 4.0, released=1),
        make_version(5, "B", 5.0, released=1),
    ]
    restored = [
        make_version(7, "C", 2.0),
        make_version(8, "C", 9.0, withdrawn=True),
        make_version(9, "C", 2.0, released=2),
    ]
    withdrawn = [
        make_version(10, "D", 1.0),
        make_version(11, "D", 8.0, released=1, withdrawn=True),
    ]
    duplicates = [make_version(12, "A", 7.0, "Motor")] * 2
    revisions_df = table(
        spark,
        "rate_revisions",
        revised_up + revised_down_with_tie + restored + withdrawn + duplicates,
    )
    assert_rows(
        revisions.compute_first_release_bias(revisions_df),
        [
            (1, "Food", 4, 1, 3, 1, 1, 1, 1, 5 / 3),
            (1, "Motor", 1, 0, 0, 0, 0, 0, None, None),
        ],
    )
    assert revisions.compute_first_release_bias(revisions_df.limit(0)).isEmpty()


@pytest.fixture
def two_years(spark):
    rows_2023 = [
        ("2023-01", "Food", 50),
        ("2023-01", "Motor", 30),
        ("2023-01", "Toys", 20),
        ("2023-02", "Food", 0),
    ]
    rows_2024 = [("2024-01", "Food", 50)] * 2 + [
        ("2024-01", "Motor", 60),
        ("2024-01", "Fuel", 90),
        ("2024-02", "Food", 5),
    ]
    return make_levels_df(spark, rows_2023 + rows_2024)


def test_momentum_requires_prior_year_baseline_and_ranks_ties_equally(two_years):
    assert_rows(
        trends.compute_industry_momentum(two_years),
        [(1, 2024, name, 1, 100, 150, -50, 1) for name in ("Food", "Motor")],
    )


def test_mix_shift_includes_added_and_removed_industries(two_years):
    shares = [("Food", 40, 50), ("Motor", 24, 30), ("Toys", 0, 20), ("Fuel", 36, 0)]
    expected = [
        (1, "2024-01", name, current, prior, current - prior, 36)
        for name, current, prior in shares
    ]
    assert_rows(trends.compute_industry_mix_shift(two_years), expected)


def test_seasonal_index_uses_only_complete_years(spark):
    rows = [
        (f"{year}-{month:02}", "Food", 10)
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    rows += [("2023-12", "Food", 120), ("2024-01", "Food", 999)]
    result_df = seasonality.compute_seasonal_index(make_levels_df(spark, rows)).drop(
        "market_id", "industry"
    )
    assert_rows(
        result_df,
        [
            (month, (100 + (650 if month == 12 else 50)) / 2, 2)
            for month in range(1, 13)
        ],
    )


def test_trailing_average_uses_fewer_months_when_series_has_gaps(spark):
    levels_df = make_levels_df(
        spark,
        [("2023-01", "Food", 10), ("2023-12", "Food", 20), ("2024-01", "Food", 60)],
    )
    result_df = kpis.compute_trailing_average(
        kpis.compute_monthly_metrics(levels_df, table(spark, "state_rates", []))
    )
    assert_rows(
        result_df.filter("date > '2023-01' AND metric != 'yoy_growth_pct'").drop(
            "market_id"
        ),
        [
            ("total_sales", "2023-12", 20, 15, 2),
            ("total_sales", "2024-01", 60, 40, 2),
            ("mom_growth_pct", "2023-12", 100, 100, 1),
            ("mom_growth_pct", "2024-01", 200, 150, 2),
        ],
    )


def test_revision_impact_of_update_insert_and_withdrawals(spark):
    levels_df = make_levels_df(
        spark,
        [
            ("2024-05", "Food", 30),
            ("2024-05", "Food", 30),
            ("2024-05", "Motor", 40),
            ("2024-04", "Food", 1),
        ],
    )
    revision_rows = [
        make_revision(9, 1, "2024-05", "Food", 1.0),
        *[make_revision(2, 1, "2024-05", "Food", 70.0, released=5)] * 2,
        make_revision(3, 1, "2024-05", "Fuel", 5.0),
        make_revision(4, 1, "2024-05", "Motor", 0.0, withdrawn=True),
        make_revision(5, 1, "2024-06", "Motor", 0.0, withdrawn=True),
    ]
    result_df = revisions.compute_level_revision_impact(
        levels_df, table(spark, "level_revisions", revision_rows)
    )
    assert_rows(
        result_df,
        [
            (1, "2024-05", 100, 75, -25, 1, 1, 1),
            (1, "2024-06", None, None, None, 0, 0, 0),
        ],
    )


@pytest.fixture
def one_rate_revised(spark):
    """Two versions with the same June release timestamp, a withdrawal in July and a new version in August."""
    key = (1, "2024-05", "CA", "West", "Food")
    minutes_per_month = 31 * 24 * 60
    rows = [
        make_revision(7, *key, 1.0),
        make_revision(8, *key, 3.0),
        make_revision(8, *key, 3.0),
    ]
    rows += [
        make_revision(1, *key, 3.0, released=minutes_per_month, withdrawn=True),
        make_revision(2, *key, 4.0, released=2 * minutes_per_month),
    ]
    return table(spark, "rate_revisions", rows)


def test_versions_are_ordered_by_release_time_then_revision_id(one_rate_revised):
    result_df = revisions.build_rate_history(one_rate_revised).select(
        "revision_id", "version_no", "valid_to", "is_current", "change_pp"
    )
    july = BASE_TIMESTAMP + timedelta(days=31)
    august = BASE_TIMESTAMP + timedelta(days=62)
    assert_rows(
        result_df,
        [
            (7, 1, BASE_TIMESTAMP, False, None),
            (8, 2, july, False, 2),
            (1, 3, august, False, None),
            (2, 4, None, True, None),
        ],
    )


def test_snapshots_reflect_rates_as_of_each_release(spark, one_rate_revised):
    keys = [(1, "CA"), (1, "CA"), (1, "TX"), (2, "CA")]
    rates_df = table(
        spark,
        "state_rates",
        [(market, "2024-05", state, None, "Food", 0.5) for market, state in keys],
    )
    result_df = revisions.build_release_snapshots(rates_df, one_rate_revised)
    unrevised = [
        (1, release, "TX", 0.5, None) for release in ("2024-06", "2024-07", "2024-08")
    ]
    expected = [
        (1, "2024-06", "CA", 3, 8),
        (1, "2024-08", "CA", 4, 2),
        (2, None, "CA", 0.5, None),
        *unrevised,
    ]
    assert_rows(
        result_df.select(
            "market_id", "release_month", "state", "yoy_pct", "revision_id"
        ),
        expected,
    )
    july_df = result_df.filter("coalesce(release_month, '2024-07') = '2024-07'").drop(
        "release_month"
    )
    assert_rows(
        revisions.get_rates_as_of_release(rates_df, one_rate_revised, "2024-07"),
        july_df,
    )
    merged_df = revisions.apply_latest_revisions(
        rates_df, revisions.get_latest_revisions(one_rate_revised, RATE_KEY), RATE_KEY
    )
    assert_rows(
        result_df.filter("coalesce(release_month, '2024-08') = '2024-08'").drop(
            "release_month"
        ),
        merged_df,
    )


def test_computes_trends_and_contributions_from_order_lines(spark, tmp_path):
    order_rows = [(1, 1997, 1), (2, 1997, 1), (1, 1998, 1), (2, 1998, 1), (1, 1998, 3)]
    line_items = [
        (0, 0, 10.0),
        (1, 0, 50.0),
        (2, 0, 20.004),
        (2, 0, 20.004),
        (3, 0, 100.0),
        (4, 0, 70.0),
        (4, 0, None),
        (4, 1, 9.0),
    ]
    tables = {
        "lineitem": (
            line_items,
            "l_orderkey LONG, l_partkey LONG, l_extendedprice DOUBLE",
        ),
        "orders": (
            [
                (order, customer, datetime(year, month, 9))
                for order, (customer, year, month) in enumerate(order_rows)
            ],
            "o_orderkey LONG, o_custkey LONG, o_orderdate TIMESTAMP_NTZ",
        ),
        "part": ([(0, "Tin"), (1, None)], "p_partkey LONG, p_type STRING"),
        "customer": ([(1, 1), (2, 2)], "c_custkey LONG, c_nationkey INT"),
        "nation": (
            [(1, "Upland", 0), (2, "Lowland", 0)],
            "n_nationkey INT, n_name STRING, n_regionkey INT",
        ),
        "region": ([(0, "North")], "r_regionkey INT, r_name STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    trends_df = orders.order_lines_to_trends(spark, str(tmp_path))
    assert_rows(
        trends_df,
        [
            ("1998-01", "Tin", 140, None, None, 100),
            ("1998-03", "Tin", 70, -0.5, None, 50),
        ],
    )
    shares_df = orders.order_lines_to_contribution(spark, str(tmp_path)).filter(
        "industry = 'Tin'"
    )
    assert_rows(
        shares_df.select("date", "state", "yoy_pct", "state_contribution"),
        [
            ("1998-01", "Upland", 300, 0.75),
            ("1998-01", "Lowland", 100, 0.25),
            ("1998-03", "Upland", None, None),
        ],
    )
