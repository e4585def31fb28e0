"""Queries that clean the fact tables and deduplicate them to one row per key."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import repairs
from tillscope.sources.landing import read_crosswalk, read_feed, read_states
from tillscope.sources.tables import read_rates
from tillscope.storage import make_unique_path


def deduplicated_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one level per key from the latest landed file, since duplicate keys misalign lag calculations."""
    files = read_feed(spark, data_dir, "level_files")
    crosswalk = read_crosswalk(spark, data_dir)
    return repairs.publish_deduplicated_levels(
        files, crosswalk, make_unique_path(spark, "deduplicated")
    )


def repair_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rates with standardized states, regions and industries, and quarantine unrepairable rows."""
    lookups = read_states(spark, data_dir), read_crosswalk(spark, data_dir)
    return repairs.publish_repaired_rates(
        read_rates(spark, data_dir), *lookups, make_unique_path(spark, "repaired")
    )
