"""Parse and average raw wide-format rates, which have one string value per month."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import parse_number, round_stable
from tillscope.functions.text import trimmed
from tillscope.operators.mapping import map_industry_or_total, join_state_lookup
from tillscope.schemas import RATE_SERIES_KEY
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.sources.csv_files import BARE_MONTH_PATTERN, PREFIXED_MONTH_PATTERN

_STRING_ARRAY_TYPE = "array<string>"

# Months of a series packed into each aggregated row. "start" is the first month's 1-based index in the window.
MONTHS_PER_ROW = 12
_ROW_KEY = [*RATE_SERIES_KEY, "start", "reported"]


def month_column_names(wide_df: DataFrame) -> list[str]:
    """Return the column names matching ``YYYYMM``, falling back to ``yyYYYYMM`` if there are none."""
    for pattern in (BARE_MONTH_PATTERN, PREFIXED_MONTH_PATTERN):
        if month_cols := [name for name in wide_df.columns if re.match(pattern, name)]:
            return month_cols
    raise ValueError(
        f"no month columns such as 202201 or yy202201 among {wide_df.columns}"
    )


def month_cells(month_cols: list[str]) -> Column:
    """Pack the given month columns into an array of ``(date, cell)`` structs."""
    dates = F.lit([_column_name_to_month(name) for name in month_cols])
    return F.arrays_zip(
        dates.alias("date"), F.array(*month_cols).cast(_STRING_ARRAY_TYPE).alias("cell")
    )


def month_columns_in_window(wide_df: DataFrame, window: MonthRange) -> list[str]:
    """Return the names of the month columns that fall within ``window``."""
    return [
        name
        for name in month_column_names(wide_df)
        if _column_name_to_month(name) in window.months
    ]


def unpivot_rates(wide_df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot month columns into rows of ``id_cols``, ``date`` and ``yoy_pct`` (null if non-numeric)."""
    long_df = wide_df.select(
        *id_cols, F.inline(month_cells(month_column_names(wide_df)))
    )
    return long_df.select(*id_cols, "date", parse_number("cell").alias("yoy_pct"))


def prepare_wide_lines(
    wide_df: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Convert ``stateabbr``, ``naics`` and month columns to the input schema of :func:`compute_series_means`.

    Supports both batch and streaming DataFrames.
    """
    cols_by_month = {
        _column_name_to_month(name): name for name in month_column_names(wide_df)
    }
    return wide_df.select(
        "market_id",
        F.col("stateabbr").alias("state"),
        "naics",
        F.lit(True).alias("has_codes"),
        F.array(*[cols_by_month.get(month) or F.lit(None) for month in window.months])
        .cast(_STRING_ARRAY_TYPE)
        .alias("cells"),
        F.lit([month in cols_by_month for month in window.months]).alias("reported"),
    )


def compute_series_means(
    lines: DataFrame,
    crosswalk: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Average monthly rates across trade codes, returning one array per state, industry and 12-month chunk.

    The mean is unweighted because sales by code are unavailable. Lines with no mapped industry are dropped.
    Packing 12 months per row reduces the rows to hash and shuffle by a factor of 12, and keeps the aggregate
    width independent of the window length. Apply :func:`with_regions` and :func:`explode_monthly_rates` to
    get the fact rows.

    Args:
        lines: ``market_id``, ``state``, ``naics``, ``has_codes``, and two arrays aligned with the window:
            ``cells`` (raw strings) and ``reported`` (whether the market reported the month).
        crosswalk: Mapping rules from trade codes to industries.
        window: The month range covered by the arrays.
        extras: Additional aggregate expressions, keyed by output column name.
    """
    mapped = map_industry_or_total(lines, crosswalk).filter(
        F.col("industry").isNotNull()
    )
    chunks = (
        mapped.withColumns(
            {"state": trimmed("state"), "rates": F.transform("cells", parse_number)}
        )
        .withColumn(
            "start",
            F.explode(F.lit(list(range(1, len(window.months) + 1, MONTHS_PER_ROW)))),
        )
        .withColumns(
            {
                name: F.slice(name, "start", MONTHS_PER_ROW)
                for name in ("rates", "reported")
            }
        )
    )
    agg_exprs = {"yoy_pct": _aggregate_per_month(F.avg), **(extras or {})}
    return chunks.groupBy(*_ROW_KEY).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def dispersion_exprs() -> dict[str, Column]:
    """Return ``extras`` for :func:`compute_series_means` with the sample size and range behind each mean."""
    return {
        "yoy_min": _aggregate_per_month(F.min),
        "yoy_max": _aggregate_per_month(F.max),
        "line_count": F.count("*"),
        "value_count": _aggregate_per_month(F.count),
    }


def with_regions(series: DataFrame, states: DataFrame) -> DataFrame:
    """Look up each state's region and drop rows without one. Joining after aggregation keeps the join small."""
    return (
        join_state_lookup(series, states, "region")
        .filter(F.col("region").isNotNull())
        .drop("matched_by")
    )


def explode_monthly_rates(
    series: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Explode the output of :func:`with_regions` into one row per reported month.

    The rate is null for months with no numeric value.
    """
    array_cols = [name for name, dtype in series.dtypes if dtype.startswith("array")]
    scalar_cols = [name for name in series.columns if name not in array_cols]
    metric_cols = [name for name in series.columns if name not in (*_ROW_KEY, "region")]
    dates = F.slice(F.lit(window.months), "start", MONTHS_PER_ROW).alias("date")
    return (
        series.select(*scalar_cols, F.inline(F.arrays_zip(dates, *array_cols)))
        .filter("reported")
        .select("market_id", "date", "state", "region", "industry", *metric_cols)
        .withColumn("yoy_pct", round_stable("yoy_pct"))
    )


def _aggregate_per_month(agg_func: Callable[[Column], Column]) -> Column:
    return F.array(
        *[agg_func(F.get("rates", offset)) for offset in range(MONTHS_PER_ROW)]
    )


def _column_name_to_month(col_name: str) -> str:
    return f"{col_name[-6:-2]}-{col_name[-2:]}"
