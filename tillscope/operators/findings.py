"""Diagnostics for failed data quality checks: the offending series, keys, rows and labels in the fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.month_masks import month_bit, build_span_masks, month_span
from tillscope.functions.months import month_from_index, month_index
from tillscope.functions.numbers import null_to_zero, percent
from tillscope.operators.mapping import target_industries
from tillscope.operators.validation import DATASETS, union_facts
from tillscope.schemas import MARKET_MONTH_KEY
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.skew import top_n_per_group


def build_month_calendar(
    fact: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """List every month in the window or the fact table per market, with ``row_count`` and ``in_window``."""
    actual = fact.groupBy(*MARKET_MONTH_KEY).count()
    expected = (
        actual.select("market_id")
        .distinct()
        .withColumn("date", F.explode(F.lit(window.months)))
    )
    return actual.join(expected, MARKET_MONTH_KEY, "full").select(
        *MARKET_MONTH_KEY,
        null_to_zero("count").alias("row_count"),
        window.contains(F.col("date")).alias("in_window"),
    )


def find_missing_months(
    df: DataFrame, series_key: list[str], window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return the series with months missing from the window, listing those month indexes in the ``absent`` array."""
    month_idx = F.col("month")
    expected_masks = build_span_masks(window)
    actual_masks = {
        span: null_to_zero(
            F.bit_or(F.when(month_span(month_idx) == span, month_bit(month_idx)))
        )
        for span in expected_masks
    }
    missing_masks = [
        F.bitwise_not(actual_masks[span]).bitwiseAND(mask)
        for span, mask in expected_masks.items()
    ]
    incomplete_series = (
        df.withColumn("month", month_index("date"))
        .groupBy(*series_key)
        .agg(F.array(*missing_masks).alias("lacking"))
        .filter(F.array_max("lacking") > 0)
    )

    def is_missing(month: Column) -> Column:
        return (
            F.get("lacking", month_span(month) - min(expected_masks)).bitwiseAND(
                month_bit(month)
            )
            > 0
        )

    window_months = F.sequence(F.lit(window.indexes[0]), F.lit(window.indexes[-1]))
    return incomplete_series.select(
        *series_key, F.filter(window_months, is_missing).alias("absent")
    )


def find_series_gaps(
    levels: DataFrame, rates: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return one row per run of consecutive missing months in each series.

    These gaps pass the market-level coverage check, but they misalign the lags used to compute growth.
    """
    series_key = ["dataset", "market_id", "state", "industry"]
    gap_starts = F.filter(
        "absent", lambda month: ~F.array_contains("absent", month - 1)
    )
    gap_ends = F.filter("absent", lambda month: ~F.array_contains("absent", month + 1))
    gaps = find_missing_months(union_facts(levels, rates), series_key, window).select(
        *series_key,
        F.inline(F.arrays_zip(gap_starts.alias("first"), gap_ends.alias("last"))),
    )
    return gaps.select(
        *series_key,
        month_from_index("first").alias("gap_start"),
        month_from_index("last").alias("gap_end"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("gap_months"),
    )


def find_duplicate_keys(levels: DataFrame, rates: DataFrame) -> DataFrame:
    """Find duplicate keys in each fact table and flag those with conflicting values."""
    row_count = F.count("*")
    non_null_count = F.count("value")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < row_count) | (F.min("value") < F.max("value"))
    )
    return (
        union_facts(levels, rates)
        .groupBy("dataset", "market_id", "date", "state", "industry")
        .agg(
            (row_count - 1).alias("surplus_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            has_conflict.alias("conflicting"),
        )
        .filter("surplus_rows > 0")
    )


def find_out_of_range_rates(
    rates: DataFrame, valid_range: RateRange = VALID_RATE_RANGE
) -> DataFrame:
    """Return rows with an out-of-range rate, with ``side`` indicating which bound is violated."""
    side = F.when(F.col("yoy_pct") < valid_range.low, "low").otherwise("high")
    return rates.filter(~valid_range.contains(F.col("yoy_pct"))).withColumn(
        "side", side
    )


def compute_rate_extremes(
    rates: DataFrame, valid_range: RateRange = VALID_RATE_RANGE
) -> DataFrame:
    """Compute the minimum rate, maximum rate and out-of-range row count per market."""
    return rates.groupBy("market_id").agg(
        F.min("yoy_pct").alias("yoy_min"),
        F.max("yoy_pct").alias("yoy_max"),
        F.count_if(~valid_range.contains(F.col("yoy_pct"))).alias("out_of_range_rows"),
    )


def get_lowest_violations(
    rates: DataFrame, valid_range: RateRange = VALID_RATE_RANGE, sample_size: int = 5
) -> DataFrame:
    """Return each market's lowest out-of-range rates as sample rows for its validation report."""
    sort_cols = ["yoy_pct", "date", "state", "industry"]
    samples = top_n_per_group(
        find_out_of_range_rates(rates, valid_range),
        ["market_id"],
        sort_cols,
        sample_size,
        "sample_no",
    )
    return samples.select(
        "market_id", "sample_no", "date", "state", "industry", "yoy_pct"
    )


def compute_null_rates(
    fact: DataFrame,
    measure: str = "yoy_pct",
    dimensions: tuple[str, ...] = ("date", "state", "industry"),
) -> DataFrame:
    """Compute a measure's null rate per market, for each member of each dimension and overall (``all``)."""
    grouping_sets = [
        ["market_id"],
        *[["market_id", dimension] for dimension in dimensions],
    ]
    dimension_name = F.coalesce(
        *[F.when(F.grouping(dimension) == 0, dimension) for dimension in dimensions],
        F.lit("all"),
    )
    counts = fact.groupingSets(grouping_sets, "market_id", *dimensions).agg(
        dimension_name.alias("dimension"),
        F.count("*").alias("row_count"),
        F.count_if(F.col(measure).isNull()).alias("null_rows"),
    )
    return counts.select(
        "market_id",
        "dimension",
        F.coalesce(*dimensions, F.lit("all")).alias("member"),
        "row_count",
        "null_rows",
        percent("null_rows", "row_count").alias("null_pct"),
    )


def compare_industry_labels(
    levels: DataFrame, rates: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compare each fact table's industry labels with the target list, reporting status and date range per label."""
    label_key = ["market_id", "dataset", "industry"]
    month_idx = month_index("date")
    actual = (
        union_facts(levels, rates)
        .groupBy(*label_key, month_idx.alias("month"))
        .count()
        .groupBy(*label_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("months_present"),
            month_from_index(F.min("month")).alias("first_month"),
            month_from_index(F.max("month")).alias("last_month"),
        )
    )
    expected = (
        levels.select("market_id")
        .union(rates.select("market_id"))
        .distinct()
        .withColumns({"target": target_industries(crosswalk), "expected": F.lit(True)})
        .withColumn("dataset", F.explode(F.lit(list(DATASETS))))
        .select(
            "market_id", "dataset", F.explode("target").alias("industry"), "expected"
        )
    )
    status = (
        F.when(F.col("row_count").isNull(), "missing")
        .when(F.col("expected"), "ok")
        .otherwise("unexpected")
    )
    return actual.join(expected, label_key, "full").select(
        *label_key,
        status.alias("status"),
        null_to_zero("row_count").alias("row_count"),
        null_to_zero("months_present").alias("months_present"),
        "first_month",
        "last_month",
    )
