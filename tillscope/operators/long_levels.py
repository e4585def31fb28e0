"""Parse raw lines from long-format level files into typed records."""

from pyspark.sql import DataFrame

from tillscope.functions.columns import evaluate_once
from tillscope.functions.months import parse_month
from tillscope.functions.numbers import parse_number
from tillscope.operators.mapping import map_industry_or_total


def parse_level_lines(lines: DataFrame) -> DataFrame:
    """Add parsed ``date`` and ``sales_amount`` columns. Unparseable values become null."""
    return lines.select(
        "*",
        evaluate_once(parse_month("date_text")).alias("date"),
        parse_number("value_text").alias("sales_amount"),
    )


def build_long_levels(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each line's month, industry and sales amount, any of which may be null."""
    mapped = map_industry_or_total(parse_level_lines(lines), crosswalk)
    return mapped.select(
        "file_id", "market_id", "line_no", "date", "industry", "sales_amount"
    )
