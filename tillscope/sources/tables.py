"""Read Parquet tables. Each table is stored as a file or folder at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas
from tillscope.storage import exists, join_path


def table_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, applying its declared schema if it has one."""
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(f"table not found: {table_path(folder, name)}")
    reader = (
        spark.read.schema(schemas.TABLE_SCHEMAS[name])
        if name in schemas.TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that processes each Parquet file once, as it arrives.

    The stream uses the table's declared schema. For wide-format rates, the month columns are fixed at startup.
    """
    schema = read_table(spark, folder, name).schema
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    path_glob = join_path(folder, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path_glob)
    )


def read_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published levels fact table, falling back to ``national_levels``."""
    return _read_fact(spark, folder, schemas.LEVELS_FACT_NAME, "national_levels")


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published rates fact table, falling back to ``state_rates``."""
    return _read_fact(spark, folder, schemas.RATES_FACT_NAME, "state_rates")


def read_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the levels and rates fact tables."""
    return read_levels(spark, folder), read_rates(spark, folder)


def _read_fact(
    spark: SparkSession, folder: str, published_name: str, fallback_name: str
) -> DataFrame:
    return read_table(
        spark,
        folder,
        (
            published_name
            if exists(spark, table_path(folder, published_name))
            else fallback_name
        ),
    )
