"""General-purpose Column helpers."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def constant(value: list, data_type: str) -> Column:
    """Build a single literal from a large or nested value. ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters use it.

    Catalyst inlines a column's full expression into every filter it pushes down. It cannot push a filter
    below the generator that produces the column, so the expression is wrapped in a single-element explode.
    """
    return F.explode(F.array(expr))
