"""Publish tables as Parquet for downstream processing and as CSV for dashboards and end users.

Every writer fully overwrites its output and returns the written data, read back from storage.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.sources.tables import table_path
from tillscope.storage import cached, join_path

log = logging.getLogger(__name__)

# Standard CSV with quotes escaped by doubling. Whitespace is preserved, and null is an empty field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the CSV files are not splittable. Cap each at a size suited to one task.
_CSV_ROWS_PER_FILE = 2_000_000

MAX_PLAIN_CSV_ROWS_SETTING = "spark.tillscope.maxPlainCsvRows"
# Spreadsheet row limit, minus the header. Larger tables are read programmatically, so their CSV parts are gzipped.
DEFAULT_MAX_PLAIN_CSV_ROWS = 2**20 - 1
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def csv_path(folder: str, name: str) -> str:
    """Return the path of a table's CSV output in ``folder``."""
    return join_path(folder, f"{name}.csv")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a published table's CSV output with the given ``schema``. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(csv_path(folder, name))


def write_csv(
    frame: DataFrame,
    folder: str,
    name: str,
    rows_per_file: int = _CSV_ROWS_PER_FILE,
    gzip: bool = False,
) -> DataFrame:
    """Overwrite a table as CSV part files, each with a header. Set ``rows_per_file`` to 0 for no limit."""
    writer = frame.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {})).csv(csv_path(folder, name))
    return read_csv(frame.sparkSession, folder, name, frame.schema)


def write_parquet(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table as Parquet."""
    frame.write.mode("overwrite").parquet(table_path(folder, name), compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(
        table_path(folder, name)
    )


def publish_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table as Parquet and CSV. The CSV is written from the Parquet files to keep them consistent."""
    written_df = write_parquet(frame, folder, name)
    write_csv(written_df, folder, name, gzip=_exceeds_plain_csv_limit(written_df))
    return written_df


def publish_in_order(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a sorted DataFrame like :func:`publish_table`. Part files read in name order preserve row order."""
    # Reading the Parquet files back would reorder them by size, so write both formats from the same cache.
    with cached(frame):
        written_df = write_parquet(frame, folder, name)
        write_csv(frame, folder, name, gzip=_exceeds_plain_csv_limit(written_df))
    return written_df


def publish_summary(
    frame: DataFrame, folder: str, name: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Overwrite a summary of a few rows per market as a single sorted CSV file.

    The summary is computed in parallel; only the result rows are shuffled to the single write task.
    """
    return write_csv(
        frame.repartition(1).sortWithinPartitions(*sort_columns),
        folder,
        name,
        rows_per_file=0,
    )


def report_issues(issues: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV report of a job's rejected input, and log a warning if it is not empty."""
    written_df = write_csv(issues, folder, name)
    if not written_df.isEmpty():
        log.warning("some input was left out; see %s", csv_path(folder, name))
    return written_df


def _exceeds_plain_csv_limit(written_df: DataFrame) -> bool:
    limit = written_df.sparkSession.conf.get(
        MAX_PLAIN_CSV_ROWS_SETTING, str(DEFAULT_MAX_PLAIN_CSV_ROWS)
    )
    return written_df.count() > int(limit)
