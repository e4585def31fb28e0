"""Sets of months encoded as bitmasks.

The calendar is split into five-year spans, and a mask has one bit per month of a span. The months
present in a series then form a fixed-width value that is partially aggregated before the shuffle, so
coverage and uniqueness checks shuffle one row per series instead of one per month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.settings import MonthRange

MONTHS_PER_SPAN = 60


def month_span(index: Column) -> Column:
    """Return the ID of the span that contains a month index."""
    return F.floor(index / MONTHS_PER_SPAN).cast("int")


def month_bit(index: Column) -> Column:
    """Return a mask with only the bit for the given month index set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), index % MONTHS_PER_SPAN)


def build_span_masks(month_range: MonthRange) -> dict[int, int]:
    """Return the bitmask of a month range for each span it overlaps, keyed by span ID."""
    masks: dict[int, int] = {}
    for index in month_range.indexes:
        span, bit = divmod(index, MONTHS_PER_SPAN)
        masks[span] = masks.get(span, 0) | 1 << bit
    return masks


def count_months_in_range(
    span: Column, mask: Column, month_range: MonthRange
) -> Column:
    """Count the months in a mask that fall within a month range."""
    overlaps = [
        F.when(span == span_id, mask.bitwiseAND(bits))
        for span_id, bits in build_span_masks(month_range).items()
    ]
    return F.bit_count(F.coalesce(*overlaps, F.lit(0)))
