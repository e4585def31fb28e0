"""Queries that audit and parse landed files and load them into the fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.input_audits import column_roles
from tillscope.operators.long_levels import build_long_levels
from tillscope.plans import build, facts, scans
from tillscope.sources.landing import (
    read_crosswalk,
    read_feed,
    read_landing,
    read_states,
)
from tillscope.sources.long_csv import read_long_lines
from tillscope.storage import make_unique_path


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fact tables, marts and reports from the landed files and return the KPIs and mart sizes."""
    return build.build_all(spark, data_dir, make_unique_path(spark, "build"))


def transform_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both fact tables, all or nothing per market, and return each market's load summary or error."""
    return facts.load_facts(
        spark, data_dir, make_unique_path(spark, "facts"), reconcile=False
    ).report


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish load outcome counts for all values in the landed files, along with unmapped codes and states."""
    return scans.reconcile_load(
        read_landing(spark, data_dir), make_unique_path(spark, "reconciliation")
    )


def fact_national_retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the levels fact table from every readable workbook sheet and long-format CSV file."""
    files = read_feed(spark, data_dir, "level_files")
    crosswalk = read_crosswalk(spark, data_dir)
    return facts.publish_levels_fact(
        files, crosswalk, make_unique_path(spark, "levels")
    )


def fact_state_retail_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rates fact table from wide-format CSV files, regardless of column order and header spelling."""
    files = read_feed(spark, data_dir, "rate_files")
    crosswalk = read_crosswalk(spark, data_dir)
    states = read_states(spark, data_dir)
    return facts.publish_rates_fact(
        files, crosswalk, states, make_unique_path(spark, "rates")
    )


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every landed file's size and checksum, and flag duplicate files."""
    return scans.publish_manifest(
        *_read_feeds(spark, data_dir), make_unique_path(spark, "manifest")
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role of each column in each landed CSV file, to detect schema drift before loading."""
    return column_roles(*_read_feeds(spark, data_dir))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells from the year sheets of all landed workbooks."""
    return scans.extract_workbook_cells(
        read_feed(spark, data_dir, "level_files"), make_unique_path(spark, "workbooks")
    )


def scan_long_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line of the long-format level files, with its month, industry and amount."""
    lines = read_long_lines(read_feed(spark, data_dir, "level_files"))
    return build_long_levels(lines, read_crosswalk(spark, data_dir))


def scan_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month cell of the wide-format rate files, aligned by column name within each market."""
    return scans.scan_rate_files(
        read_feed(spark, data_dir, "rate_files"), make_unique_path(spark, "rate-files")
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "level_files"), read_feed(
        spark, data_dir, "rate_files"
    )
