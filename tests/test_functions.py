"""Unit tests for the column functions, MonthRange and RateRange."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillscope.functions import month_masks, months, numbers, text
from tillscope.settings import MonthRange, RateRange


def assert_maps(spark, column_func, cases, data_type="STRING"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_func(F.col("value")).alias("result"))
            )
        )
        == cases
    )


def test_parse_number_accepts_only_decimal_or_scientific_notation(spark):
    accepted = {
        "+2.4": 2.4,
        ".5": 0.5,
        "7.": 7.0,
        "-1.2E1": -12.0,
        "\u00a0 3\t": 3.0,
        "1" + "0" * 20: 1e20,
    }
    rejected = [
        "S",
        "(S)",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1,234",
        "3.1%",
        "2d",
        "0x1p3",
        "−1",
        "٣",
    ]
    assert_maps(
        spark,
        numbers.parse_number,
        accepted | dict.fromkeys([*rejected, ".", "-", "1 2", "", None]),
    )


def test_parses_long_format_csv_dates(spark):
    april_dates = [
        "2023-04",
        "2023-04-30",
        "4/30/2023",
        "04/01/2023",
        "Apr 2023",
        " aPR 2023\u00a0",
    ]
    invalid = [
        "2023-13",
        "2023-04-31",
        "2/29/2023",
        "30/4/2023",
        "2023-4",
        "202304",
        "April 2023",
        "Apr. 2023",
    ]
    cases = (
        dict.fromkeys(april_dates, "2023-04")
        | dict.fromkeys([*invalid, "", None])
        | {"2/29/2024": "2024-02"}
    )
    assert_maps(spark, months.parse_month, cases)


def test_parses_sheet_month_labels(spark):
    invalid = [
        "Dec. 2024(p)",
        "Sept. 2023",
        "Sum 2023",
        "Jan  2022",
        "Jan.2022",
        "Jan 2022 .",
    ]
    cases = {"Jan. 2022": "2022-01", " MAY 2023 ": "2023-05", "d.e.c 2024.": "2024-12"}
    assert_maps(spark, months.parse_month_label, cases | dict.fromkeys(invalid))


def test_parses_period_codes(spark):
    cases = {
        "202201": "2022-01",
        "YY202412": "2024-12",
        "yy202213": None,
        "202200": None,
        "x202201": None,
    }
    assert_maps(spark, months.parse_period_code, cases)


def test_month_arithmetic(spark):
    def next_month(month):
        return months.month_from_index(months.month_index(month) + 1)

    assert_maps(
        spark,
        next_month,
        {"2022-12": "2023-01", "2023-09": "2023-10", "0099-01": "0099-02", None: None},
    )
    assert_maps(spark, months.half_year, {"2024-06": "2024-H1", "2024-07": "2024-H2"})
    assert_maps(spark, months.month_start, {"2024-02": date(2024, 2, 1)})


def test_trims_unicode_whitespace(spark):
    assert_maps(
        spark, text.trimmed, {"\t\u00a0a  b\u2003\n": "a  b", "  ": "", None: None}
    )
    assert_maps(spark, text.lookup_key, {" zøgal-é ": "ZØGAL-É"})


def test_code_tokens(spark):
    cases = {
        "736204": ["73620"],
        "99999712": ["99999", "712"],
        "71-73": [],
        "712.0": ["712"],
        None: [],
    }
    assert_maps(spark, text.code_tokens, cases)


def test_growth_is_null_for_zero_or_null_base(spark):
    assert_maps(
        spark,
        lambda base: numbers.growth(F.lit(3.0), base),
        {2.0: 0.5, 0.0: None, None: None},
        "DOUBLE",
    )
    assert_maps(
        spark, numbers.positive_part, {2.0: 2.0, -1.0: 0.0, None: 0.0}, "DOUBLE"
    )


def test_month_masks_cover_a_range_across_spans():
    window = MonthRange("2019-11", "2025-02")
    assert [
        mask.bit_count() for mask in month_masks.build_span_masks(window).values()
    ] == [2, 60, 2]
    assert window.months[:3] == ["2019-11", "2019-12", "2020-01"]
    assert window.years == list(range(2019, 2026))


@pytest.mark.parametrize(
    "kind, ends",
    [
        (MonthRange, ("2022-13", "2023-01")),
        (MonthRange, ("2023-02", "2023-01")),
        (RateRange, (1, 0)),
    ],
)
def test_invalid_ranges_are_rejected(kind, ends):
    with pytest.raises(ValueError):
        kind(*ends)
