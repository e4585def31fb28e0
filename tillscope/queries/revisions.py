"""Batch queries that apply revisions to fact tables and marts and track the change history."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.revisions import (
    compute_first_release_bias,
    compute_level_revision_impact,
    build_rate_history,
    build_release_snapshots,
)
from tillscope.plans import refresh
from tillscope.sinks.publish import write_parquet
from tillscope.sources.tables import read_levels, read_rates, read_table
from tillscope.storage import make_unique_path


def merge_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised rates into a stored copy of the rates fact table, and delete withdrawn ones."""
    rates = read_rates(spark, data_dir)
    revisions = read_table(spark, data_dir, "rate_revisions")
    return refresh.merge_rate_revisions(
        rates, revisions, make_unique_path(spark, "revised-rates")
    )


def refresh_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the revised series in a stored trends mart and return the refreshed mart."""
    levels = read_levels(spark, data_dir)
    revisions = read_table(spark, data_dir, "level_revisions")
    return refresh.refresh_trends_mart(
        levels, revisions, make_unique_path(spark, "revised-trends")
    )


def refresh_growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the months of a stored contribution mart affected by rate revisions."""
    rates = read_rates(spark, data_dir)
    revisions = read_table(spark, data_dir, "rate_revisions")
    return refresh.refresh_contribution_mart(
        rates, revisions, make_unique_path(spark, "revised-contribution")
    )


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rate version with its validity period (SCD Type 2) so past reports can be rebuilt."""
    history = build_rate_history(read_table(spark, data_dir, "rate_revisions"))
    return write_parquet(
        history, make_unique_path(spark, "history"), "rate_revision_history"
    )


def rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full point-in-time snapshot of each market's rates per release, to reproduce past reports."""
    return build_release_snapshots(
        read_rates(spark, data_dir), read_table(spark, data_dir, "rate_revisions")
    )


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and direction of revisions to first-release rates, to assess their reliability."""
    return compute_first_release_bias(read_table(spark, data_dir, "rate_revisions"))


def level_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of level revisions on each monthly total before they are applied."""
    return compute_level_revision_impact(
        read_levels(spark, data_dir), read_table(spark, data_dir, "level_revisions")
    )
