"""Build the levels and rates fact tables from a business's own order lines, so the marts can cover its sales too.

Part type maps to industry and customer nation maps to state. The business is treated as a single market.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.months import month_of, month_start, lag_months
from tillscope.functions.numbers import growth_pct
from tillscope.settings import MonthRange
from tillscope.sources.lookups import with_market_id


@dataclass(frozen=True)
class OrderTables:
    """The line item table and the order and part tables it references."""

    lineitem: DataFrame
    orders: DataFrame
    part: DataFrame


def get_customer_locations(
    customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Return each customer's ``state`` and ``region``, dropping customers that are missing either."""
    nations = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    locations = customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
    return locations.select(
        "c_custkey", F.col("n_name").alias("state"), F.col("r_name").alias("region")
    ).dropna()


def build_levels_from_orders(tables: OrderTables, window: MonthRange) -> DataFrame:
    """Build a levels fact table of sales by month and industry within ``window``."""
    return with_market_id(
        _aggregate_sales(
            tables,
            _filter_orders_to_window(tables.orders, window),
            ["date", "industry"],
        )
    )


def build_rates_from_orders(
    tables: OrderTables, locations: DataFrame, window: MonthRange
) -> DataFrame:
    """Build a rates fact table of year-over-year sales growth, reading the year before ``window`` as a baseline."""
    orders = _filter_orders_to_window(tables.orders, window, lead_in_months=12)
    series_key = ["state", "region", "industry"]
    sales = _aggregate_sales(
        tables,
        orders.join(locations, F.col("o_custkey") == F.col("c_custkey")),
        ["date", *series_key],
    )
    yoy_pct = growth_pct("sales_amount", lag_months("sales_amount", 12, series_key))
    rates = sales.select("date", *series_key, yoy_pct.alias("yoy_pct"))
    return with_market_id(rates.filter(window.contains(F.col("date"))))


def _filter_orders_to_window(
    orders: DataFrame, window: MonthRange, lead_in_months: int = 0
) -> DataFrame:
    """Filter orders on the raw date column to allow predicate pushdown, and add the order month as ``date``."""
    start = F.add_months(month_start(F.lit(window.first)), -lead_in_months)
    end = F.add_months(month_start(F.lit(window.last)), 1)
    order_date = F.col("o_orderdate")
    return orders.filter((order_date >= start) & (order_date < end)).withColumn(
        "date", month_of(order_date)
    )


def _aggregate_sales(
    tables: OrderTables, orders: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum line item prices by ``keys`` as decimals rounded to cents, so the result does not depend on row order."""
    price = F.col("l_extendedprice")
    parts = tables.part.select("p_partkey", F.col("p_type").alias("industry")).dropna()
    return (
        tables.lineitem.filter(F.abs(price) < math.inf)
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(*keys)
        .agg(F.sum(price.cast("decimal(28, 2)")).cast("double").alias("sales_amount"))
    )
