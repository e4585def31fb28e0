"""Month expressions. Months are stored as ``YYYY-MM`` strings and converted to integers for arithmetic."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.text import trimmed

# English month abbreviations used in report headers and CSV dates.
_MONTH_NAMES = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"

_NAMED_MONTH = rf"(?i)\A({_MONTH_NAMES}) [0-9]{{4}}\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}(-[0-9]{2})?\z"
_MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_PERIOD_CODE = r"(?i)\A(?:yy)?([0-9]{4})(0[1-9]|1[0-2])\z"


def year_of(month: ColumnOrName) -> Column:
    """Extract the calendar year from a month."""
    return F.substring(month, 1, 4).cast("int")


def month_of_year(month: ColumnOrName) -> Column:
    """Extract the month number, from 1 to 12."""
    return F.substring(month, 6, 2).cast("int")


def half_year(month: ColumnOrName) -> Column:
    """Return the half-year label for a month, such as ``2024-H2``."""
    return F.concat(
        F.substring(month, 1, 4),
        F.when(month_of_year(month) <= 6, "-H1").otherwise("-H2"),
    )


def month_index(month: ColumnOrName) -> Column:
    """Convert a month to an integer index, where consecutive calendar months differ by one."""
    return year_of(month) * 12 + month_of_year(month) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert an index back to ``YYYY-MM``; the inverse of :func:`month_index`."""
    index = as_column(index)
    year = F.floor(index / 12).cast("string")
    month_number = (index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month_number, 2, "0"))


def month_of(date: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring(as_column(date).cast("date").cast("string"), 1, 7)


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of a month, for tools that need a date-typed axis."""
    return F.make_date(year_of(month), month_of_year(month), F.lit(1))


def min_month(month: ColumnOrName = "date") -> Column:
    """Aggregate to the earliest month. An integer ``min`` uses a hash aggregate; a string ``min`` needs a sort."""
    return month_from_index(F.min(month_index(month)))


def max_month(month: ColumnOrName = "date") -> Column:
    """Aggregate to the latest month, using the same approach as :func:`min_month`."""
    return month_from_index(F.max(month_index(month)))


def lag_months(value: ColumnOrName, months: int, partition_cols: list[str]) -> Column:
    """Return a series' value exactly ``months`` calendar months before the row's ``date``, or null if absent.

    Each series, identified by ``partition_cols``, must have at most one row per month.
    """
    lag_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(month_index("date"))
        .rangeBetween(-months, -months)
    )
    return F.max(value).over(lag_window)


def parse_month(text: ColumnOrName) -> Column:
    """Parse the month from ``2023-04``, ``2023-04-30``, ``4/30/2023`` or ``Apr 2023``.

    Return null for any other format or an invalid calendar date.
    """
    text = trimmed(text)
    year_first = F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    return month_of(
        F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
        .when(text.rlike(_MONTH_FIRST_DATE), year_first.try_cast("date"))
        .otherwise(_parse_named_month(text))
    )


def parse_month_label(label: ColumnOrName) -> Column:
    """Parse the month from a report header such as ``Jan. 2022``; null for ``Sept. 2023`` or ``Dec. 2024(p)``."""
    return month_of(_parse_named_month(F.translate(trimmed(label), ".", "")))


def parse_period_code(code: ColumnOrName) -> Column:
    """Parse the month from a column name such as ``202201`` or ``yy202201``; null for an invalid month."""
    return F.when(
        as_column(code).rlike(_PERIOD_CODE),
        F.regexp_replace(code, _PERIOD_CODE, "$1-$2"),
    )


def _parse_named_month(text: Column) -> Column:
    return F.when(text.rlike(_NAMED_MONTH), F.try_to_date(text, "MMM yyyy"))
