"""Test growth, contribution, concentration, KPIs and validation against hand-computed results."""

import pytest

from tests.builders import table
from tests.support import assert_rows, collect_rows
from tillscope.operators import (
    concentration,
    contribution,
    findings,
    kpis,
    narratives,
    trends,
    validation,
)
from tillscope.settings import MonthRange


def make_levels_df(spark, amounts):
    return table(
        spark,
        "national_levels",
        [(1, date, "Food", float(amount)) for date, amount in amounts],
    )


def make_single_month_rates_df(spark, rates, date="2024-12"):
    rows = [
        (1, date, f"S{i:02}", "West", "Food", float(rate))
        for i, rate in enumerate(rates, 1)
    ]
    return table(spark, "state_rates", rows)


@pytest.fixture
def series_with_a_gap(spark):
    return make_levels_df(
        spark,
        [
            ("2022-01", 100),
            ("2022-02", 110),
            ("2022-04", 99),
            ("2022-05", 0),
            ("2022-06", 50),
        ],
    )


def test_trends_mart_lags_by_row_across_gaps(series_with_a_gap, either_route):
    assert_rows(
        trends.build_trends_mart(series_with_a_gap).select(
            "date", "mom_growth_pct", "sales_index"
        ),
        [
            ("2022-01", None, 100),
            ("2022-02", 0.1, 110),
            ("2022-04", -0.1, 99),
            ("2022-05", -1, 0),
            ("2022-06", None, 50),
        ],
    )


def test_calendar_growth_is_null_across_gaps(series_with_a_gap):
    growth = dict(
        collect_rows(
            trends.compute_calendar_growth(series_with_a_gap), "date", "mom_growth_pct"
        )
    )
    assert [growth[date] for date in sorted(growth)] == pytest.approx(
        [None, 0.1, None, None, -1, None]
    )


def test_contribution_floors_at_zero_after_averaging(spark, either_route):
    state_rates = [
        ("CA", "West", 6, -8),
        ("TX", "South", 2, 0),
        ("WA", "West", 2, -1),
        ("OH", None, None, None),
    ]
    rows = [
        (1, "2024-12", state, region, industry, rate if rate is None else float(rate))
        for state, region, *rates in state_rates
        for industry, rate in zip("XY", rates)
    ]
    mart_df = contribution.build_contribution_mart(table(spark, "state_rates", rows))
    assert_rows(
        mart_df.select(
            "industry", "state", "state_contribution", "region_contribution"
        ),
        [
            ("X", "CA", 0.6, 0.8),
            ("X", "TX", 0.2, 0.2),
            ("X", "WA", 0.2, 0.8),
            ("X", "OH", 0, 0),
            *[("Y", state, None, None) for state, *_ in state_rates],
            ("All Industries", "CA", 0, 1 / 3),
            ("All Industries", "TX", 2 / 3, 2 / 3),
            ("All Industries", "WA", 1 / 3, 1 / 3),
            ("All Industries", "OH", 0, 0),
        ],
    )


def test_tier_sizes_are_exact_with_duplicate_rows(spark, either_route):
    duplicates_df = table(
        spark, "state_rates", [(1, "2024-12", "CA", "West", "Food", 2.0)] * 14
    )
    tiers_df = (
        contribution.build_contribution_mart(duplicates_df)
        .filter("industry = 'Food'")
        .groupBy("topn_flag")
        .count()
    )
    assert_rows(tiers_df, [("Top5", 5), ("Top10", 5), ("Other", 4)])


def test_concentration_metrics_for_twelve_states(spark, either_route):
    rates_df = make_single_month_rates_df(spark, range(12, 0, -1))
    trend_df = concentration.share_trend(rates_df).select(
        "top5_share_pct", "top10_share_pct"
    )
    assert_rows(trend_df, [(5000 / 78, 7500 / 78)] * 2)
    assert_rows(
        concentration.dependency_ratio(rates_df), [(1, "2024-12", 12, 50, 28, 50 / 28)]
    )
    assert_rows(
        concentration.concentration_index(rates_df),
        [(1, "2024-12", 12, 650 / 78**2, 78**2 / 650, 4)],
    )


def test_top5_share_is_exactly_100_with_five_growing_states(spark):
    rates_df = make_single_month_rates_df(spark, [0.1, 0.7, 0.2, 1e6, 0.3, -4, 0])
    assert collect_rows(concentration.top5_share(rates_df), "top5_share_pct") == [
        (100.0,)
    ]
    assert collect_rows(
        concentration.dependency_ratio(rates_df), "rest_growth", "dependency_ratio"
    ) == [(0.0, None)]


def test_signed_method_ranks_steepest_declines_first_in_shrinking_market(spark):
    result = concentration.method_sensitivity(
        make_single_month_rates_df(spark, [3, 1, -1, -2, -3, -4, -4])
    ).first()
    assert (result.top5_positive_pct, result.top5_signed_pct, result.top5_overlap) == (
        100,
        140,
        3,
    )
    assert result.correlation < 0


@pytest.mark.parametrize(
    "year_before, now, ending",
    [
        (
            [1] * 10,
            [1] * 20,
            "25.0% of growth in 2024-12, down 25.0 points on the year: dependence is easing.",
        ),
        (
            [1] * 10,
            [1, -1],
            "100.0% of growth in 2024-12, up 50.0 points on the year: dependence is rising.",
        ),
        ([0.1, 0.2], [7], "100.0% of growth in 2024-12, the same as a year earlier."),
        ([], [7], "100.0% of growth in 2024-12."),
        ([7], [-1], "No state grew in 2024-12."),
    ],
)
def test_risk_callout_describes_latest_month(spark, year_before, now, ending):
    rates_df = make_single_month_rates_df(spark, year_before, "2023-12").union(
        make_single_month_rates_df(spark, now)
    )
    [(callout,)] = collect_rows(
        narratives.build_risk_callouts(concentration.concentration_change(rates_df)),
        "callout",
    )
    assert callout.endswith(ending)


def test_missing_month_breaks_leader_streak(spark):
    dates = ["2022-11", "2022-12", "2023-01", "2023-03", "2023-04", "2023-05"]
    rates_df = table(
        spark, "state_rates", [(1, date, "CA", None, "Food", 1.0) for date in dates]
    )
    assert_rows(
        concentration.leader_persistence(rates_df), [(1, "CA", 6, 6, 6, 3, "2022-11")]
    )
    assert_rows(concentration.tier_transitions(rates_df), [(1, "Top5", "Top5", 4, 1.0)])


def test_kpi_snapshot_uses_latest_month_in_levels(spark):
    levels_df = make_levels_df(
        spark, zip(MonthRange("2023-12", "2024-12").months, [100] * 12 + [124])
    )
    rates_df = make_single_month_rates_df(spark, [1] * 10, "2025-01").union(
        make_single_month_rates_df(spark, [1], "2023-12")
    )
    assert_rows(
        kpis.snapshot(kpis.compute_monthly_metrics(levels_df, rates_df)).drop(
            "market_id"
        ),
        [
            ("total_sales", "2024-12", 124, 102),
            ("mom_growth_pct", "2024-12", 24, 2),
            ("yoy_growth_pct", "2024-12", 24, 24),
            ("top5_state_growth_share_pct", "2024-12", None, 50),
        ],
    )


def test_invalid_rates_fail_every_check_and_missing_levels_count_as_empty(spark):
    rows = [(1, "2022-01", "CA", "West", "A", rate) for rate in (-100.0, 300.0, 301.0)]
    rows += [
        (1, "2022-03", "TX", "South", "A", None),
        (1, "2022-04", "ZZ", None, "C", -101.0),
    ]
    crosswalk_df = table(
        spark, "industry_crosswalk", [(1, "1", "A", None), (2, None, "B", None)]
    )
    month_range = MonthRange("2022-01", "2022-03")
    profile_df = validation.profile_facts(
        make_levels_df(spark, []),
        table(spark, "state_rates", rows),
        crosswalk_df,
        month_range,
    )
    assert_rows(
        validation.validation_report(profile_df),
        [
            (1, "rates", 3, 1, 2, 20, 2, "B", "C", -101, 301, 2, 3, 1),
            (
                1,
                "levels",
                0,
                3,
                0,
                None,
                0,
                "A; B",
                "None",
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )
    violations_df = findings.get_lowest_violations(table(spark, "state_rates", rows))
    report_lines = (
        narratives.render_validation_markdown(profile_df, violations_df)
        .first()
        .markdown.splitlines()
    )
    assert report_lines[0] == "# Validation of market 1"
    assert {
        "| Values missing | n/a | 20.00% |",
        "| Industries missing | A; B | B |",
    } <= set(report_lines)
    assert [line for line in report_lines if line.startswith("| 2022")] == [
        "| 2022-04 | ZZ | C | -101.00% |",
        "| 2022-01 | CA | A | 301.00% |",
    ]
    assert {
        "The facts are not fit to publish.",
        "- The rates have 2 value(s) out of range.",
    } <= set(report_lines)
    assert sum(line.startswith("- The ") for line in report_lines) == 6
    assert_rows(
        validation.evaluate_quality_checks(profile_df).drop("market_id"),
        [
            ("rates", "coverage", 2, False),
            ("rates", "uniqueness", 2, False),
            ("rates", "industry_set", 1, False),
            ("rates", "yoy_range", 2, False),
            ("levels", "coverage", 3, False),
            ("levels", "uniqueness", 0, True),
            ("levels", "industry_set", 2, False),
        ],
    )


def test_finds_series_gaps_in_multi_year_range(spark):
    levels_df = make_levels_df(
        spark, [("2019-10", 1), ("2020-02", 1), ("2020-02", 1), ("2031-01", 1)]
    )
    gaps_df = findings.find_series_gaps(
        levels_df,
        make_single_month_rates_df(spark, []),
        MonthRange("2019-09", "2026-01"),
    )
    assert_rows(
        gaps_df.select("gap_start", "gap_end", "gap_months"),
        [
            ("2019-09", "2019-09", 1),
            ("2019-11", "2020-01", 3),
            ("2020-03", "2026-01", 71),
        ],
    )
