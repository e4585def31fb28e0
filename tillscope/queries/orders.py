"""Queries that build the trends and contribution marts from a business's own order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.contribution import build_contribution_mart
from tillscope.operators.order_lines import (
    OrderTables,
    get_customer_locations,
    build_levels_from_orders,
    build_rates_from_orders,
)
from tillscope.operators.trends import build_trends_mart
from tillscope.settings import MonthRange
from tillscope.sources.tables import read_table
from tillscope.storage import materialize

# Analysis window for the order data.
ORDER_WINDOW = MonthRange("1998-01", "2000-12")


def order_lines_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends mart from order lines, treating part types as industries."""
    levels = materialize(
        build_levels_from_orders(_read_order_tables(spark, data_dir), ORDER_WINDOW)
    )
    return build_trends_mart(levels).drop("market_id")


def order_lines_to_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contribution mart from order lines, treating customer nations as states."""
    locations = get_customer_locations(
        *[
            read_table(spark, data_dir, name)
            for name in ("customer", "nation", "region")
        ]
    )
    rates = materialize(
        build_rates_from_orders(
            _read_order_tables(spark, data_dir), locations, ORDER_WINDOW
        )
    )
    return build_contribution_mart(rates).drop("market_id")


def _read_order_tables(spark: SparkSession, data_dir: str) -> OrderTables:
    return OrderTables(
        *[read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")]
    )
