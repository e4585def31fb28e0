"""Streaming queries that each process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.landing import read_crosswalk, read_states
from tillscope.sources.tables import read_levels, read_rates, stream_table
from tillscope.storage import make_unique_path
from tillscope.streaming import facts, monitors


def stream_level_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the levels fact table incrementally as workbooks and CSV files land."""
    files = stream_table(spark, data_dir, "level_files")
    crosswalk = read_crosswalk(spark, data_dir)
    return facts.load_level_files(
        files, crosswalk, make_unique_path(spark, "level-files")
    ).result()


def stream_rate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rates fact table, updating each mean as new raw lines arrive."""
    wide_rates = stream_table(spark, data_dir, "wide_rates")
    crosswalk = read_crosswalk(spark, data_dir)
    states = read_states(spark, data_dir)
    return facts.maintain_rates_fact(
        wide_rates, crosswalk, states, make_unique_path(spark, "rate-lines")
    ).result()


def stream_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into a copy of the levels fact table, handling late and duplicate arrivals."""
    levels = read_levels(spark, data_dir)
    revisions = stream_table(spark, data_dir, "level_revisions")
    return facts.apply_level_revisions(
        levels, revisions, make_unique_path(spark, "level-revisions")
    ).result()


def stream_top5_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top five states' share of growth, recomputing each month affected by a revision."""
    rates = read_rates(spark, data_dir)
    revisions = stream_table(spark, data_dir, "rate_revisions")
    return monitors.track_top5_share(
        rates, revisions, make_unique_path(spark, "top5-share")
    ).result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, withdrawn and invalid rate revisions per market and release day."""
    revisions = stream_table(spark, data_dir, "rate_revisions")
    return monitors.monitor_quality(
        revisions, make_unique_path(spark, "revision-quality")
    ).result()


def stream_release_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each market's revision deliveries. A closed session signals that a rebuild is due."""
    revisions = stream_table(spark, data_dir, "rate_revisions")
    return monitors.track_delivery_bursts(
        revisions, make_unique_path(spark, "bursts")
    ).result()
