"""Read long-format level files: one line per month and trade code, with column names that vary by file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import evaluate_once
from tillscope.skew import repartition_small_scan
from tillscope.sources.csv_files import (
    find_column_for_role,
    parse_data_lines,
    get_field,
    parse_header,
    get_column_index,
)
from tillscope.sources.workbooks import is_workbook


def read_long_lines(files: DataFrame) -> DataFrame:
    """Return one row of raw text values per data line, for level files with both a date and a value column."""
    return parse_data_lines(
        _with_layout(repartition_small_scan(files, "file_id")).filter("usable")
    ).select(
        "file_id",
        "market_id",
        "line_no",
        get_field("date_at").alias("date_text"),
        get_field("value_at").alias("value_text"),
        get_field("code_at").alias("naics"),
        F.col("code_at").isNotNull().alias("has_codes"),
    )


def find_invalid_long_files(files: DataFrame) -> DataFrame:
    """Return the level files that :func:`read_long_lines` skips because the date or value column is missing."""
    return (
        _with_layout(files)
        .filter(~F.col("usable"))
        .select("file_id", "market_id", "file_name")
    )


def _with_layout(files: DataFrame) -> DataFrame:
    column_indexes = {
        f"{role}_at": get_column_index(find_column_for_role(role))
        for role in ("date", "value", "code")
    }
    return (
        files.filter(~is_workbook())
        .withColumn("header", evaluate_once(parse_header()))
        .withColumns(column_indexes)
        .withColumn(
            "usable", F.col("date_at").isNotNull() & F.col("value_at").isNotNull()
        )
    )
