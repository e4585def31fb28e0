"""Business constants, and the month and rate ranges that jobs take as parameters."""

import re
from dataclasses import dataclass

from pyspark.sql import Column

# Label for the rollup rows that average a state's rates across industries.
ALL_INDUSTRIES = "All Industries"
# Default industry for records that arrive without a NAICS code.
TOTAL_RETAIL = "Total Retail"

_MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months, with both bounds in ``YYYY-MM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        for month in (self.first, self.last):
            if not _MONTH.fullmatch(month):
                raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
        if self.first > self.last:
            raise ValueError(
                f"month range ends before it starts: {self.first} to {self.last}"
            )

    @property
    def indexes(self) -> range:
        """The months as consecutive integer indexes, consistent with ``functions.months.month_index``."""
        first, last = (
            int(month[:4]) * 12 + int(month[5:]) - 1
            for month in (self.first, self.last)
        )
        return range(first, last + 1)

    @property
    def months(self) -> list[str]:
        """All months in the range, in chronological order."""
        return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in self.indexes]

    @property
    def years(self) -> list[int]:
        """All calendar years that overlap the range."""
        return list(range(int(self.first[:4]), int(self.last[:4]) + 1))

    def contains(self, month: Column) -> Column:
        """Check whether a ``YYYY-MM`` column is in range, comparing strings to allow Parquet predicate pushdown."""
        return month.between(self.first, self.last)


@dataclass(frozen=True)
class RateRange:
    """An inclusive range of plausible year-over-year rates, in percent."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(
                f"rate range ends before it starts: {self.low} to {self.high}"
            )

    def contains(self, rate: Column) -> Column:
        """Check whether a rate is in range. A null rate yields null, so it is neither in nor out of range."""
        return rate.between(self.low, self.high)


ANALYSIS_WINDOW = MonthRange("2022-01", "2024-12")
VALID_RATE_RANGE = RateRange(-100.0, 300.0)
