"""Parse the headers and data lines of landed CSV files from a binary ``content`` column.

Spark's CSV reader aligns multiple files by column position, which silently assigns values to the wrong
month when layouts differ. This module treats headers as data, so a single plan handles any number of
layouts without collecting headers to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, evaluate_once
from tillscope.functions.text import empty_to_null, has_content, trimmed

# Case-insensitive header patterns that identify each column's role.
ROLE_PATTERNS = {
    "date": r"(?i)\A(date|month)\z",
    "value": r"(?i)sales|value",
    "code": r"(?i)naics",
    "state": r"(?i)\A(state|state_abbr|stateabbr|state_name)\z",
}

# Month column patterns. The prefixed form is a fallback, used only when no column has the bare form.
BARE_MONTH_PATTERN = r"^[0-9]{6}$"
PREFIXED_MONTH_PATTERN = r"(?i)^yy[0-9]{6}$"

# Matches a comma and the following field: either fully quoted, or everything up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_header() -> Column:
    """Return a file's trimmed column names, or an empty array if the file is empty."""
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    header_line = F.regexp_extract(first_line, "\\A\ufeff?([^\r]*)", 1)
    return F.when(
        has_content(header_line), F.transform(_split_fields(header_line), trimmed)
    ).otherwise(F.array())


def filter_header_names(header: ColumnOrName, pattern: str) -> Column:
    """Return the header names that match ``pattern``, preserving their order."""
    return F.filter(header, lambda name: name.rlike(pattern))


def find_column_for_role(role: str, header: ColumnOrName = "header") -> Column:
    """Return the first header name that matches the pattern for ``role``, or null if none does."""
    return F.get(filter_header_names(header, ROLE_PATTERNS[role]), 0)


def find_month_columns(header: ColumnOrName = "header") -> Column:
    """Return the month column names, preferring the bare form over the prefixed form."""
    bare_months = filter_header_names(header, BARE_MONTH_PATTERN)
    return F.when(F.size(bare_months) > 0, bare_months).otherwise(
        filter_header_names(header, PREFIXED_MONTH_PATTERN)
    )


def get_column_index(name: Column) -> Column:
    """Return the 0-based index of ``name`` in ``header``: -1 if it is absent, null if ``name`` is null."""
    return F.array_position("header", name).cast("int") - 1


def get_field(index: ColumnOrName) -> Column:
    """Return the value at ``index`` in a line's ``fields``, or null if it is empty or out of range."""
    return empty_to_null(F.get("fields", index))


def parse_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line after the header, replacing ``content`` with ``line_no`` and ``fields``."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    text_lines = F.split(F.col("content").cast("string"), "[\r\n]+")
    data_lines = F.filter(
        text_lines, lambda line, index: (index > 0) & has_content(line)
    )
    return files.select(
        *passthrough_cols, F.posexplode(data_lines).alias("line_index", "line")
    ).select(
        *passthrough_cols,
        (F.col("line_index") + 1).cast("long").alias("line_no"),
        evaluate_once(_split_fields(F.col("line"))).alias("fields"),
    )


def _split_fields(line: Column) -> Column:
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
