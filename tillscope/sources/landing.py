"""Read a load's inputs from the landing folder: two file feeds and two lookup tables.

Each input is either a Parquet table or raw files::

    level_files.parquet           or  level_files/[market_id=N/]<workbooks and long CSV files>
    rate_files.parquet            or  rate_files/[market_id=N/]<wide CSV files>
    industry_crosswalk.parquet    or  industry_crosswalk.csv
    state_region_map.parquet      or  state_region_map.csv
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import evaluate_once
from tillscope.sources import loose_files
from tillscope.sources.lookups import (
    DEFAULT_MARKET_ID,
    read_crosswalk_csv,
    read_states_csv,
)
from tillscope.sources.tables import read_table, table_path
from tillscope.storage import exists, join_path, materialize, qualify_path

# Pickle by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(loose_files)

_MARKET_PARTITION_PATTERN = re.compile(r"market_id=(-?[0-9]+)")
_BYTES_PER_TASK = 1 << 26


@dataclass(frozen=True)
class LandingInputs:
    """The inputs required to load both fact tables."""

    level_files: DataFrame
    rate_files: DataFrame
    crosswalk: DataFrame
    states: DataFrame


def read_landing(spark: SparkSession, folder: str) -> LandingInputs:
    """Read all four inputs. Fails fast with ``FileNotFoundError`` if any is missing."""
    return LandingInputs(
        crosswalk=read_crosswalk(spark, folder),
        states=read_states(spark, folder),
        level_files=read_feed(spark, folder, "level_files"),
        rate_files=read_feed(spark, folder, "rate_files"),
    )


def read_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ordered rules that map trade codes to industries."""
    return _read_table_or_raw(
        spark, folder, "industry_crosswalk", ".csv", read_crosswalk_csv
    )


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state-to-region lookup table."""
    return _read_table_or_raw(
        spark, folder, "state_region_map", ".csv", read_states_csv
    )


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed of landed files as one row per file."""
    return _read_table_or_raw(spark, folder, name, "", read_loose_files)


def read_loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files in a folder and its ``market_id=N`` subfolders as one row per file.

    Every file is included, regardless of size or name. Executors list the market folders only once, so
    files that arrive later are excluded from every step of the load.
    """
    root = qualify_path(spark, folder)
    subfolders = (
        entry.base_name for entry in loose_files.entries(root) if not entry.is_file
    )
    market_by_folder = {
        join_path(root, name): int(match[1])
        for name in subfolders
        if (match := _MARKET_PARTITION_PATTERN.fullmatch(name))
    }
    market_by_folder[root] = DEFAULT_MARKET_ID
    folders_df = spark.createDataFrame(
        pa.table(
            {
                "folder": list(market_by_folder),
                "market_id": list(market_by_folder.values()),
            }
        )
    )

    parallelism = spark.sparkContext.defaultParallelism
    listing_df = materialize(
        folders_df.repartition(parallelism, "folder").mapInArrow(
            loose_files.list_files, loose_files.FILE_LISTING_SCHEMA
        )
    )
    num_partitions = max(
        parallelism, (listing_df.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_TASK
    )
    content = F.arrow_udf(loose_files.read_contents, "binary")("folder", "file_name")
    return listing_df.repartition(num_partitions, "folder", "file_name").select(
        F.xxhash64("market_id", "file_name").alias("file_id"),
        "market_id",
        "file_name",
        "landed_at",
        evaluate_once(content).alias("content"),
    )


def _read_table_or_raw(
    spark: SparkSession,
    folder: str,
    name: str,
    raw_suffix: str,
    read_raw: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    if exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    raw_path = join_path(folder, name + raw_suffix)
    if not exists(spark, raw_path):
        raise FileNotFoundError(
            f"found neither {table_path(folder, name)} nor {raw_path}"
        )
    return read_raw(spark, raw_path)
