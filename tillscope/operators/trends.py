"""Sales trend metrics from the levels fact: growth, sales index and industry mix.

Most operators first aggregate the fact by month. A market's row count is then bounded by its months
and industries, so subsequent window partitions stay small regardless of the input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import (
    month_from_index,
    month_index,
    lag_months,
    year_of,
)
from tillscope.functions.numbers import (
    growth,
    growth_pct,
    null_to_zero,
    percent,
    round_stable,
)
from tillscope.schemas import LEVEL_KEY, MARKET_INDUSTRY_KEY, MARKET_MONTH_KEY
from tillscope.skew import SkewSafeWindow, skew_join

# Lag offset, in periods, for each growth metric.
GROWTH_LAGS = {"mom": 1, "yoy": 12}


def compute_industry_totals(levels: DataFrame) -> DataFrame:
    """Sum ``sales_amount`` and count ``source_rows`` per market, month and industry."""
    return levels.groupBy(*LEVEL_KEY).agg(
        F.sum("sales_amount").alias("sales_amount"), F.count("*").alias("source_rows")
    )


def compute_market_totals(levels: DataFrame) -> DataFrame:
    """Compute ``total_sales`` across all industries per market and month."""
    return levels.groupBy(*MARKET_MONTH_KEY).agg(
        F.sum("sales_amount").alias("total_sales")
    )


def period_growth_exprs(
    amount_col: str, partition_cols: list[str]
) -> dict[str, Column]:
    """Return fractional ``mom`` and ``yoy`` growth expressions for series with at most one row per ``date``.

    Lags are row-based, so missing months shift the comparison to an earlier period.
    """
    series_window = Window.partitionBy(*partition_cols).orderBy("date")
    return {
        metric: growth(amount_col, F.lag(amount_col, offset).over(series_window))
        for metric, offset in GROWTH_LAGS.items()
    }


def build_trends_mart(levels: DataFrame) -> DataFrame:
    """Build the trends mart by adding fractional growth and a base-100 sales index to each fact row.

    Lags are row-based, so gaps and duplicate keys shift them; use :func:`compute_calendar_growth` for
    calendar-aligned lags. Rows are not deduplicated across files, so series length is unbounded.
    """
    series_window = SkewSafeWindow(
        keys=MARKET_INDUSTRY_KEY,
        order=["date", "sales_amount"],
        lags={
            metric: ("sales_amount", offset) for metric, offset in GROWTH_LAGS.items()
        },
        firsts={"base": "sales_amount"},
    )
    return series_window.add_to(
        levels.select(*LEVEL_KEY, "sales_amount"), levels.select(*MARKET_INDUSTRY_KEY)
    ).select(
        *LEVEL_KEY,
        "sales_amount",
        *[
            growth("sales_amount", metric).alias(f"{metric}_growth_pct")
            for metric in GROWTH_LAGS
        ],
        percent("sales_amount", "base").alias("sales_index"),
    )


def total_growth(levels: DataFrame) -> DataFrame:
    """Compute each market's monthly total and its percentage growth, using row-based lags."""
    growth_exprs = period_growth_exprs("total_sales", ["market_id"])
    return compute_market_totals(levels).withColumns(
        {f"{metric}_growth_pct": expr * 100 for metric, expr in growth_exprs.items()}
    )


def compute_calendar_growth(levels: DataFrame) -> DataFrame:
    """Compute fractional growth against the previous calendar month and year, adding rows for missing months."""
    month_idx = month_index("date")
    next_observed_idx = F.lead(month_idx).over(
        Window.partitionBy(*MARKET_INDUSTRY_KEY).orderBy("date")
    )
    is_observed = F.col("month") == month_idx
    gap_filled = (
        compute_industry_totals(levels)
        .withColumn("until", F.coalesce(next_observed_idx - 1, month_idx))
        .withColumn("month", F.explode(F.sequence(month_idx, "until")))
        .select(
            "market_id",
            month_from_index("month").alias("date"),
            "industry",
            F.when(is_observed, F.col("sales_amount")).alias("sales_amount"),
            F.when(is_observed, F.col("source_rows")).otherwise(0).alias("source_rows"),
        )
    )
    growth_exprs = period_growth_exprs("sales_amount", MARKET_INDUSTRY_KEY)
    return gap_filled.withColumns(
        {f"{metric}_growth_pct": expr for metric, expr in growth_exprs.items()}
    )


def industry_share(levels: DataFrame) -> DataFrame:
    """Add the market's monthly ``total_sales`` and each row's percentage share of that total."""
    with_total = skew_join(
        levels.select(*LEVEL_KEY, "sales_amount"),
        compute_market_totals(levels),
        MARKET_MONTH_KEY,
    )
    return with_total.withColumn("share_pct", percent("sales_amount", "total_sales"))


def compute_industry_mix(levels: DataFrame) -> DataFrame:
    """Compute ``share_pct`` of monthly sales, with one row per market, month and industry."""
    monthly_total = F.sum("sales_amount").over(Window.partitionBy(*MARKET_MONTH_KEY))
    return compute_industry_totals(levels).select(
        *LEVEL_KEY, percent("sales_amount", monthly_total).alias("share_pct")
    )


def compute_industry_mix_shift(levels: DataFrame) -> DataFrame:
    """Compute the year-over-year shift in each industry's share and in the overall mix, in percentage points."""
    shares = compute_industry_mix(levels).filter(F.col("share_pct").isNotNull())
    # Emit each share twice: for its own month, and as the prior-year share 12 months later.
    offset_shares = shares.withColumn("ahead", F.explode(F.lit([0, 12])))
    paired_shares = offset_shares.groupBy(
        "market_id", (month_index("date") + F.col("ahead")).alias("month"), "industry"
    ).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("share_pct"))).alias("now"),
        F.max(F.when(F.col("ahead") == 12, F.col("share_pct"))).alias("prior"),
    )
    month_window = Window.partitionBy("market_id", "month")
    shift = null_to_zero("now") - null_to_zero("prior")
    shifts = paired_shares.select(
        "market_id",
        month_from_index("month").alias("date"),
        "industry",
        null_to_zero("now").alias("share_pct"),
        null_to_zero("prior").alias("prior_share_pct"),
        round_stable(shift).alias("shift_pp"),
        round_stable(F.sum(F.abs(shift)).over(month_window) / 2).alias("mix_change_pp"),
        (
            (F.count("now").over(month_window) > 0)
            & (F.count("prior").over(month_window) > 0)
        ).alias("comparable"),
    )
    return shifts.filter("comparable").drop("comparable")


def compute_industry_momentum(levels: DataFrame) -> DataFrame:
    """Compute each industry's mean year-over-year growth, gap to market growth and rank per year."""
    # The grouping sets add the market total as an extra series with a null industry.
    monthly = levels.groupingSets([LEVEL_KEY, MARKET_MONTH_KEY], *LEVEL_KEY).agg(
        F.sum("sales_amount").alias("amount")
    )
    yearly = (
        monthly.repartition("market_id")
        .withColumn(
            "yoy", growth_pct("amount", lag_months("amount", 12, MARKET_INDUSTRY_KEY))
        )
        .filter(F.col("yoy").isNotNull())
        .groupBy("market_id", year_of("date").alias("year"), "industry")
        .agg(
            F.count("*").alias("months_used"),
            round_stable(F.avg("yoy")).alias("avg_yoy_pct"),
        )
    )
    year_window = Window.partitionBy("market_id", "year")
    is_total = F.col("industry").isNull()
    return (
        yearly.withColumn(
            "market_yoy_pct",
            F.max(F.when(is_total, F.col("avg_yoy_pct"))).over(year_window),
        )
        .filter(~is_total)
        .withColumn("gap_pp", F.col("avg_yoy_pct") - F.col("market_yoy_pct"))
        .withColumn(
            "momentum_rank",
            F.rank().over(year_window.orderBy(F.desc("avg_yoy_pct"))).cast("long"),
        )
    )


def compute_growth_stability(levels: DataFrame) -> DataFrame:
    """Summarize the frequency and volatility of each market's year-over-year growth, and its peak sales month."""
    monthly = total_growth(levels).withColumn("yoy", round_stable("yoy_growth_pct"))
    return monthly.groupBy("market_id").agg(
        F.count("yoy").alias("growth_months"),
        F.count_if(F.col("yoy") > 0).alias("positive_months"),
        F.avg("yoy").alias("avg_yoy_pct"),
        F.min("yoy").alias("min_yoy_pct"),
        F.max("yoy").alias("max_yoy_pct"),
        F.stddev_samp("yoy").alias("stddev_yoy_pct"),
        F.min_by("date", F.struct(-F.col("total_sales"), "date")).alias("peak_month"),
        F.max("total_sales").alias("peak_sales"),
    )
