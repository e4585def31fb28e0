"""Filter tables by month, relative to each market's latest month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.months import (
    min_month,
    max_month,
    month_from_index,
    month_index,
)
from tillscope.skew import already_stored, broadcast_if_small, filter_by_market
from tillscope.storage import materialize

# Trailing period length for KPIs and for dashboards with no date range selected.
TRAILING_MONTHS = 12


def get_market_date_ranges(df: DataFrame) -> DataFrame:
    """Return each market's ``earliest_month`` and ``latest_month``."""
    return df.groupBy("market_id").agg(
        min_month().alias("earliest_month"), max_month().alias("latest_month")
    )


def filter_by_market_months(df: DataFrame, market_months: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose market and month are in ``market_months``, which should be cheap to re-read."""
    matched, _ = split_by_months(prefilter_by_months(df, market_months), market_months)
    return matched


def split_by_months(
    df: DataFrame, market_months: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows matched by :func:`filter_by_market_months` and the unmatched rows.

    The months are collected into one array per market before the join.
    """
    months_by_market = broadcast_if_small(
        market_months.groupBy("market_id").agg(F.collect_set("date").alias("_months")),
        already_stored,
    )
    is_match = F.array_contains("_months", F.col("date"))
    return filter_by_market(df, months_by_market, is_match), filter_by_market(
        df, months_by_market, is_match, "left_anti"
    )


def prefilter_by_months(df: DataFrame, market_months: DataFrame) -> DataFrame:
    """Filter ``df`` to the months and the market ID range found in ``market_months``.

    This simple predicate is pushed down to the Parquet scan, which can skip data for other months or
    markets. The set collected to the driver is bounded: there are only 120,000 valid months.
    """
    bounds = market_months.agg(
        F.collect_set("date"), F.min("market_id"), F.max("market_id")
    )
    months, min_market_id, max_market_id = bounds.first()
    return df.filter(
        F.col("date").isin(sorted(months))
        & F.col("market_id").between(min_market_id, max_market_id)
    )


def filter_trailing_months(
    df: DataFrame, num_months: int = TRAILING_MONTHS
) -> DataFrame:
    """Return the rows in the ``num_months`` calendar months ending with each market's latest month."""
    end_index = month_index("latest_month")
    market_months = get_market_date_ranges(df).withColumn(
        "month", F.explode(F.sequence(end_index - (num_months - 1), end_index))
    )
    return filter_by_market_months(
        df,
        materialize(
            market_months.select("market_id", month_from_index("month").alias("date"))
        ),
    )


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Return the rows in each market's latest month."""
    return filter_trailing_months(df, 1)
