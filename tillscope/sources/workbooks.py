"""Parse landed Excel workbooks into a single DataFrame of cells."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.skew import repartition_small_scan
from tillscope.sources import xlsx

# Pickle by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

_FILE_ID_COLUMNS = ["file_id", "market_id", "file_name"]


def is_workbook() -> Column:
    """Return whether ``file_name`` has an ``.xlsx`` extension, ignoring case."""
    return F.col("file_name").rlike(r"(?i)\.xlsx\z")


def parse_workbooks(
    files: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return the cells of every sheet named after a year in ``window``.

    The result also has two kinds of rows with null ``cell_text``: a placeholder for each empty year sheet,
    and an ``error`` row for each unreadable file. Parsing is the expensive step of a load, so materialize
    the result if more than one action uses it.
    """
    workbooks = repartition_small_scan(
        files.where(is_workbook()).select(*_FILE_ID_COLUMNS, "content"), "file_id"
    )
    schema = StructType(
        [*workbooks.drop("content").schema, *from_arrow_schema(xlsx.CELL_SCHEMA)]
    )
    year_sheets = {str(year) for year in window.years}
    return workbooks.mapInArrow(
        partial(xlsx.decode_batches, sheets=year_sheets), schema
    )


def filter_non_empty_cells(parsed_df: DataFrame) -> DataFrame:
    """Drop the placeholder and error rows from the output of :func:`parse_workbooks`."""
    return parsed_df.where(F.col("cell_text").isNotNull()).drop("error")


def unreadable_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_workbooks` could not read, with their errors."""
    return parsed_df.where(F.col("error").isNotNull()).select(
        *_FILE_ID_COLUMNS, "error"
    )
