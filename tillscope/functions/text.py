"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column

# Matches any Unicode whitespace. Spark's built-in trim removes only the ASCII space.
SPACE = r"\p{IsWhite_Space}"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def has_content(text: ColumnOrName) -> Column:
    """Check whether text contains a non-whitespace character."""
    return as_column(text).rlike(f"[^{SPACE}]")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def lookup_key(text: ColumnOrName) -> Column:
    """Normalize text into a lookup key by trimming and uppercasing it. Accents are preserved."""
    return F.upper(trimmed(text))


def code_tokens(code: ColumnOrName) -> Column:
    """Extract tokens of three to five digits from a trade code: ``'4411, 452311'`` gives 4411 and 45231."""
    return F.regexp_extract_all(F.coalesce(code, F.lit("")), F.lit("[0-9]{3,5}"), 0)


def label_list(labels: ColumnOrName) -> Column:
    """Sort and join an array of labels for a report; return the string ``None`` if it is empty."""
    return F.when(
        F.size(labels) > 0, F.array_join(F.sort_array(labels), "; ")
    ).otherwise("None")
