"""Test lookups and sheet parsing against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.support import assert_rows, collect_rows
from tillscope.operators import mapping, sheets, wide_rates
from tillscope.settings import MonthRange


@pytest.mark.parametrize("further_rules", [0, 3_000])
def test_map_industry_uses_first_matching_rule(spark, further_rules):
    rules = builders.RULES + [
        (100 + n, str(44_000 + n), f"Trade {n}", None) for n in range(further_rules)
    ]
    codes_by_industry = {
        "Food": ["445", "44511", "445.0", "441, 445"],
        "General": ["452311", "99999452"],
        "Motor": ["4411,4412"],
        "Electronics": ["442,443"],
        "Other": ["447", "451"],
        None: ["44-45", "44X72", "TOTAL", "", None, "722", "1445"],
    }
    expected = [
        (code, industry)
        for industry, codes in codes_by_industry.items()
        for code in codes
    ] * 2
    input_df = spark.createDataFrame([(code,) for code, _ in expected], "naics STRING")
    crosswalk = builders.table(spark, "industry_crosswalk", rules[::-1])
    assert_rows(mapping.map_industry(input_df, crosswalk).drop("priority"), expected)


def test_prefix_can_be_empty_and_never_matches_shorter_token(spark):
    crosswalk = builders.table(
        spark,
        "industry_crosswalk",
        [(1, "04451", "Long", None), (2, "044", "Short", None), (3, "-", "Any", None)],
    )
    expected = [
        ("04451", "Long"),
        ("0445", "Short"),
        ("044", "Short"),
        ("4451", "Any"),
        ("44", None),
    ]
    input_df = spark.createDataFrame([(code,) for code, _ in expected], "naics STRING")
    assert_rows(mapping.map_industry(input_df, crosswalk).drop("priority"), expected)


def test_empty_crosswalk_returns_null_industry(spark):
    input_df = spark.createDataFrame([("445",)], "naics STRING")
    assert_rows(
        mapping.map_industry(input_df, builders.crosswalk(spark).limit(0)),
        [("445", None, None)],
    )


def test_map_region_prefers_abbreviation_and_breaks_ties_by_min_region(spark):
    lookup = [
        (1, " ab", "Twin", "West", None, None),
        (1, "CD", "AB", "East", None, None),
        (1, "EF", "twin ", "North", None, None),
        (1, "GH", "", None, None, None),
        (1, "", "GH", "South", None, None),
    ]
    rows = [(1, "Ab\u00a0"), (1, "TWIN"), (1, "gh"), (1, " "), (1, None), (2, "AB")]
    input_df = spark.createDataFrame(rows, "market_id BIGINT, state STRING")
    assert_rows(
        mapping.map_region(input_df, builders.table(spark, "state_region_map", lookup)),
        [
            (1, "Ab", "abbr", "West"),
            (1, "TWIN", "name", "North"),
            (1, "gh", "name", "South"),
            (1, "", None, None),
            (1, None, None, None),
            (2, "AB", None, None),
        ],
    )


@pytest.fixture
def report_cells(spark):
    return builders.table(
        spark, "sheet_cells", builders.make_cell_rows(builders.REPORT_SHEET)
    )


def test_sheet_totals_sum_parent_and_child_codes_and_treat_suppressed_as_zero(
    spark, report_cells
):
    assert_rows(
        sheets.aggregate_sheet_levels(report_cells, builders.crosswalk(spark)).select(
            "date", "industry", "sales_amount"
        ),
        [
            ("2022-01", "Food", 180.0),
            ("2022-02", "Food", 110.0),
            ("2022-01", "Clothing", 30.0),
            ("2022-02", "Clothing", 0.0),
        ],
    )


def test_child_codes_can_be_filtered_out(spark, report_cells):
    parents = sheets.aggregate_sheet_levels(
        report_cells, builders.crosswalk(spark), only_lines=F.length("naics") == 3
    )
    assert collect_rows(
        parents.filter("date = '2022-01' AND industry = 'Food'"), "sales_amount"
    ) == [(100.0,)]


def test_audit_measures_double_counting(spark, report_cells):
    assert_rows(
        sheets.measure_double_counting(report_cells, builders.crosswalk(spark)).drop(
            "market_id", "file_name", "sheet"
        ),
        [
            ("2022-01", "Food", 180.0, 100.0, 1.8, 2, 1),
            ("2022-02", "Food", 110.0, 110.0, 1.0, 2, 1),
            ("2022-01", "Clothing", 30.0, 30.0, 1.0, 1, 1),
            ("2022-02", "Clothing", 0.0, 0.0, None, 1, 1),
        ],
    )


def test_title_containing_january_is_detected_as_header(spark):
    grids = {
        "2022": builders.REPORT_SHEET,
        "2023": [["Since January"], [None, None, "Jan. 2023"]],
        "2024": [["x"]],
    }
    rows = [
        cell
        for year, grid in grids.items()
        for cell in builders.make_cell_rows(grid, sheet=year)
    ]
    assert_rows(
        sheets.audit_sheet_headers(builders.table(spark, "sheet_cells", rows)).drop(
            "market_id", "file_name"
        ),
        [
            ("2022", 1, 3, 1, "ok"),
            ("2023", 0, 0, 0, "no_month_columns"),
            ("2024", None, 0, 0, "no_header"),
        ],
    )


def test_sheets_outside_window_are_excluded(report_cells):
    assert sheets.extract_sheet_values(
        report_cells, MonthRange("2023-01", "2023-12")
    ).isEmpty()


def test_unprefixed_month_columns_take_precedence(spark):
    wide_df = spark.createDataFrame([(1, "5", "6")], ["line_id", "yy202201", "202202"])
    assert collect_rows(wide_rates.unpivot_rates(wide_df, ["line_id"])) == [
        (1, "2022-02", 6.0)
    ]
    with pytest.raises(ValueError, match="no month columns"):
        wide_rates.unpivot_rates(wide_df.select("line_id"), ["line_id"])
