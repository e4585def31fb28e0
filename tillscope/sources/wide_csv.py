"""Read wide-format rate files: one line per state and trade code, one column per month.

A market's files are treated as a union by column name, in file name order. The state, code and month
columns are inferred from their combined headers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import evaluate_once
from tillscope.functions.months import parse_period_code
from tillscope.functions.numbers import parse_number
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.skew import (
    already_stored,
    broadcast_if_small,
    skew_join,
    repartition_small_scan,
)
from tillscope.sources import csv_files
from tillscope.sources.csv_files import (
    parse_data_lines,
    get_field,
    parse_header,
    get_column_index,
)


def infer_market_layouts(files: DataFrame) -> DataFrame:
    """Infer each market's ``state_column``, ``code_column`` and ``month_columns``, with an ``error`` if invalid."""
    header_names = files.select(
        "market_id",
        "file_name",
        F.posexplode_outer(parse_header()).alias("position", "name"),
    )
    name = F.col("name")

    def find_first_column(role: str) -> Column:
        sort_key = F.struct("file_name", "position", "name")
        return F.min(F.when(name.rlike(csv_files.ROLE_PATTERNS[role]), sort_key))[
            "name"
        ]

    is_month = name.rlike(csv_files.BARE_MONTH_PATTERN) | name.rlike(
        csv_files.PREFIXED_MONTH_PATTERN
    )
    layouts = header_names.groupBy("market_id").agg(
        find_first_column("state").alias("state_column"),
        find_first_column("code").alias("code_column"),
        F.sort_array(F.collect_set(F.when(is_month, name))).alias("month_names"),
    )
    return layouts.select(
        "market_id",
        "state_column",
        "code_column",
        csv_files.find_month_columns("month_names").alias("month_columns"),
        F.when(F.col("state_column").isNull(), "no_state_column")
        .when(F.size("month_names") == 0, "no_month_columns")
        .alias("error"),
    )


def find_invalid_markets(layouts: DataFrame) -> DataFrame:
    """Return the markets whose rate files are skipped because of an invalid layout, with the error."""
    return layouts.filter(F.col("error").isNotNull()).select("market_id", "error")


def read_wide_cells(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot to one typed row per data line and market month column. The rate is null if a file lacks the column."""
    months = F.transform(
        "month_columns",
        lambda name: F.struct(
            name.alias("period_label"),
            parse_period_code(name).alias("date"),
            get_column_index(name).alias("position"),
        ),
    )
    return (
        _parse_wide_lines(files, layouts, months.alias("months"))
        .select(
            "file_id",
            "market_id",
            "line_no",
            "state",
            "naics",
            "fields",
            F.inline("months"),
        )
        .select(
            "file_id",
            "market_id",
            "line_no",
            "period_label",
            "state",
            "naics",
            "date",
            parse_number(F.get("fields", "position")).alias("yoy_pct"),
        )
    )


def read_wide_lines(
    files: DataFrame, layouts: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return data lines with ``cells`` and ``reported`` arrays that have one element per month in ``window``.

    A month is reported if any of the market's files has a column for it. If a market uses several month
    column prefixes (``yy202201`` and ``YY202201``), each line produces one row per prefix so that no
    values are dropped.
    """
    month_codes = F.lit([month.replace("-", "") for month in window.months])
    prefixes = F.array_distinct(
        F.transform("month_columns", lambda name: F.left(name, F.length(name) - 6))
    )
    indexes_per_prefix = F.transform(
        prefixes,
        lambda prefix: F.transform(
            month_codes, lambda month: get_column_index(F.concat(prefix, month))
        ),
    )
    reported = F.transform(
        month_codes,
        lambda month: F.exists("month_columns", lambda name: name.endswith(month)),
    )
    return (
        _parse_wide_lines(
            files,
            layouts,
            indexes_per_prefix.alias("spellings"),
            reported.alias("reported"),
        )
        .withColumn("positions", F.explode("spellings"))
        .select(
            "market_id",
            "state",
            "naics",
            F.col("code_at").isNotNull().alias("has_codes"),
            F.transform("positions", lambda index: F.get("fields", index)).alias(
                "cells"
            ),
            "reported",
        )
    )


def _parse_wide_lines(
    files: DataFrame, layouts: DataFrame, *per_file_cols: Column
) -> DataFrame:
    """Parse data lines and extract ``state`` and ``naics``. ``per_file_cols`` are evaluated once per file.

    ``layouts`` should be materialized. If it is small enough to broadcast, the join does not shuffle file contents.
    """
    valid_layouts = broadcast_if_small(
        layouts.filter(F.col("error").isNull()), already_stored
    )
    files_with_layout = skew_join(
        repartition_small_scan(files, "file_id"), valid_layouts, ["market_id"], "inner"
    ).select("*", evaluate_once(parse_header()).alias("header"))
    column_indexes = [
        get_column_index(F.col(f"{role}_column")).alias(f"{role}_at")
        for role in ("state", "code")
    ]
    lines = parse_data_lines(
        files_with_layout.select(
            "file_id", "market_id", "content", *column_indexes, *per_file_cols
        )
    )
    return lines.withColumns(
        {"state": get_field("state_at"), "naics": get_field("code_at")}
    )
