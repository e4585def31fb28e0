"""Test saved views against hand-computed results. Metrics cover the whole market regardless of view filters."""

import pytest

from tests.builders import table
from tests.support import assert_rows, collect_rows
from tillscope.operators import dashboards
from tillscope.plans.dashboards import publish_dashboards

WIDE, NARROW, OVERALL, REVERSED = range(4)


@pytest.fixture
def views(spark):
    return table(
        spark,
        "dashboard_views",
        [
            (WIDE, 1, "2020-01", "2030-12", [], "Food"),
            (NARROW, 1, "2024-03", "2024-03", ["Food", "Food"], "Food"),
            (OVERALL, 1, None, None, None, None),
            (REVERSED, 1, "2024-04", "2024-03", None, "Motor"),
        ],
    )


@pytest.fixture
def rates(spark):
    """Return rates where Food's top-5 share is 100% in March 2023 and 90% in March 2024. Only Motor has April data."""
    rows = [
        ("2024-03", state, "Food", rate)
        for state, rate in zip("ABCDEFG", [5.0, 1.0, 1.0, 1.0, 1.0, 1.0, None])
    ]
    rows += [
        ("2023-03", "A", "Food", 2.0),
        ("2024-03", "A", "Motor", -7.0),
        ("2024-04", "A", "Motor", -2.0),
    ]
    regions = {"A": "West"}
    return table(
        spark,
        "state_rates",
        [(1, date, state, regions.get(state), *rest) for date, state, *rest in rows],
    )


@pytest.fixture
def levels(spark):
    rows = [
        ("2024-01", "Food", 20.0),
        ("2024-03", "Food", 15.0),
        ("2024-03", "Food", 15.0),
        ("2024-03", "Motor", 90.0),
    ]
    return table(spark, "national_levels", [(1, *row) for row in rows])


def filter_by_view(rows, view_id):
    return [row[1:] for row in rows if row[0] == view_id]


def test_selection_growth_uses_history_before_date_range(levels, views):
    actual = collect_rows(
        dashboards.selection_growth(levels, views),
        "view_id",
        "date",
        "sales_amount",
        "mom_growth",
    )
    assert_rows(filter_by_view(actual, NARROW), [("2024-03", 30, 0.5)])
    assert_rows(
        filter_by_view(actual, OVERALL), [("2024-01", 20, None), ("2024-03", 120, 5)]
    )
    assert not filter_by_view(actual, REVERSED)


def test_contribution_slices_preserve_mart_shares_and_tiers(rates, views):
    actual = collect_rows(
        dashboards.contribution_slices(rates, views),
        "view_id",
        "date",
        "state",
        "state_contribution",
        "topn_flag",
    )
    march_rows = [
        ("2024-03", "A", 0.5, "Top5"),
        *[("2024-03", state, 0.1, "Top5") for state in "BCDE"],
    ]
    march_rows += [("2024-03", "F", 0.1, "Top10"), ("2024-03", "G", 0, "Top10")]
    assert_rows(filter_by_view(actual, NARROW), march_rows)
    assert_rows(
        filter_by_view(actual, WIDE), [*march_rows, ("2023-03", "A", 1, "Top5")]
    )
    assert {("2024-03", "A", 0, "Top10"), ("2024-03", "B", 0.2, "Top5")} <= set(
        filter_by_view(actual, OVERALL)
    )


def test_state_map_shows_latest_month_including_negative_and_null_rates(rates, views):
    actual = collect_rows(
        dashboards.build_state_maps(rates, views).filter("state IN ('A', 'G')"),
        "view_id",
        "date",
        "state",
        "yoy_pct",
    )
    narrow_rows = [(NARROW, "2024-03", "A", 5), (NARROW, "2024-03", "G", None)]
    assert_rows(
        actual,
        [*narrow_rows, (OVERALL, "2024-04", "A", -2), (REVERSED, "2024-03", "A", -7)],
    )


def test_risk_callout_compares_with_month_outside_date_range(rates, views):
    actual = collect_rows(
        dashboards.build_risk_sheets(rates, views).drop("market_id", "industry")
    )
    ranked_shares = enumerate(zip("ABCDEFG", [50, 10, 10, 10, 10, 10, 0]), 1)
    march_rows = [
        ("snapshot", "2024-03", rank, *state_share)
        for rank, state_share in ranked_shares
    ]
    march_rows += [
        ("trend", "2024-03", 5, None, 90),
        ("trend", "2024-03", 10, None, 100),
        ("callout", "2024-03", 5, "falling", -10),
    ]
    assert_rows(filter_by_view(actual, NARROW), march_rows)
    assert_rows(
        filter_by_view(actual, WIDE),
        march_rows + [("trend", "2023-03", top_n, None, 100) for top_n in (5, 10)],
    )
    assert ("callout", "2024-04", 5, None, None) in filter_by_view(actual, OVERALL)
    assert not filter_by_view(actual, REVERSED)


def test_all_sheets_are_published_and_share_denominator_includes_unselected_industries(
    levels, rates, views, tmp_path
):
    chart_rows = collect_rows(
        publish_dashboards(levels, rates, views, str(tmp_path)).drop("market_id")
    )
    assert_rows(
        filter_by_view(chart_rows, NARROW),
        [
            ("heatmap_sales", "2024", "03", 30),
            ("heatmap_yoy", "2024", "03", None),
            ("industry_share", "Food", "2024-03", 25),
            ("region_contribution", "West", "2024-03", 0.5),
            ("region_contribution", None, "2024-03", 0.5),
            ("top_vs_long_tail", "Top5", "2024-03", 0.9),
            ("top_vs_long_tail", "Rest", "2024-03", 0.1),
        ],
    )
    for name in (
        "selection_growth",
        "state_growth_map",
        "risk_dashboard",
        "dashboard_charts",
    ):
        assert {
            part_file.read_text()[:8]
            for part_file in (tmp_path / f"{name}.csv").glob("*.csv")
        } == {"view_id,"}
