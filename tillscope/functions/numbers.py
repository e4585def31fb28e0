"""Number parsing and growth calculations. A missing value is always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.text import SPACE

_NUMBER = rf"\A{SPACE}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){SPACE}*+\z"
# Fast path that matches nearly all cells. It needs no trimming and cannot overflow, which halves the parsing cost.
_PLAIN_NUMBER = r"\A-?[0-9]{1,15}+(?:\.[0-9]*+)?+\z"

STABLE_DECIMALS = 9


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation such as ``+2.4``, ``.5`` or ``1.2e1`` to a finite double, else null.

    A plain cast is too permissive: it accepts ``NaN``, ``Infinity`` and ``2d``.
    """
    text = as_column(text)
    value = F.regexp_extract(text, _NUMBER, 1).cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER), text.cast("double")).when(
        text.rlike(_NUMBER), F.when(F.abs(value) < math.inf, value)
    )


def round_stable(value: ColumnOrName) -> Column:
    """Round a floating-point aggregate so that summation order cannot break a tie or flip a sign."""
    return F.round(value, STABLE_DECIMALS)


def positive_part(rate: ColumnOrName) -> Column:
    """Floor a rate at zero. A null rate counts as zero growth."""
    rate = as_column(rate)
    return F.when(rate > 0, rate).otherwise(0.0)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is zero or null."""
    return F.try_divide(part, total) * 100


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change as a fraction; null if the previous value is zero or null."""
    return F.try_divide(current, previous) - 1


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change; null if the previous value is zero or null."""
    return growth(current, previous) * 100


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace a null count or sum with zero."""
    return F.coalesce(value, F.lit(0))
