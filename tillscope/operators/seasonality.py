"""Compute sales seasonality and seasonally adjusted long-term growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import month_index, month_of_year, year_of
from tillscope.functions.numbers import percent
from tillscope.operators.trends import compute_industry_totals
from tillscope.schemas import MARKET_INDUSTRY_KEY
from tillscope.settings import ANALYSIS_WINDOW, MonthRange


def pivot_month_by_year(
    monthly: DataFrame, value_col: str, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Pivot ``value_col`` for a heatmap, with a row per market and calendar month and a ``yYYYY`` column per year."""
    return (
        monthly.filter(window.contains(F.col("date")))
        .withColumn("year", F.concat(F.lit("y"), year_of("date").cast("string")))
        .groupBy("market_id", month_of_year("date").alias("month_no"))
        .pivot("year", [f"y{year}" for year in window.years])
        .sum(value_col)
    )


def compute_seasonal_index(levels: DataFrame) -> DataFrame:
    """Compute each calendar month's sales as a percentage of the monthly average, per industry over complete years."""
    year_window = Window.partitionBy(*MARKET_INDUSTRY_KEY, year_of("date"))
    avg_monthly_sales = F.avg("sales_amount").over(year_window)
    ratios = (
        compute_industry_totals(levels)
        .repartition(*MARKET_INDUSTRY_KEY)
        .select(
            *MARKET_INDUSTRY_KEY,
            month_of_year("date").alias("month_no"),
            percent("sales_amount", avg_monthly_sales).alias("ratio"),
            ((F.count("*").over(year_window) == 12) & (avg_monthly_sales > 0)).alias(
                "year_counts"
            ),
        )
    )
    return (
        ratios.filter("year_counts")
        .groupBy(*MARKET_INDUSTRY_KEY, "month_no")
        .agg(F.avg("ratio").alias("seasonal_index"), F.count("*").alias("years_used"))
    )


def fit_seasonal_trend(levels: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log sales on a linear trend and calendar-month fixed effects, per industry.

    An ``annual_factor`` of 1.03 means 3 percent annual growth, and a ``scatter_factor`` of 1 means a perfect
    fit. With one intercept per calendar month, the slope equals the pooled within-month slope, so two
    aggregations give the exact fit. Months without positive sales are excluded.
    """
    log_sales = F.when(F.col("sales_amount") > 0, F.log("sales_amount"))
    time_index = month_index("date")
    month_stats = (
        compute_industry_totals(levels)
        .repartition(*MARKET_INDUSTRY_KEY)
        .groupBy(*MARKET_INDUSTRY_KEY, month_of_year("date"))
        .agg(
            F.count(log_sales).alias("months"),
            F.regr_sxx(log_sales, time_index).alias("sxx"),
            F.regr_sxy(log_sales, time_index).alias("sxy"),
            F.regr_syy(log_sales, time_index).alias("syy"),
        )
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    # Floating-point rounding can make the squared error of a perfect fit slightly negative.
    squared_error = F.abs(F.sum("syy") - slope * F.sum("sxy"))
    return month_stats.groupBy(*MARKET_INDUSTRY_KEY).agg(
        F.sum("months").alias("months_used"),
        F.exp(slope * 12).alias("annual_factor"),
        F.exp(F.sqrt(F.try_divide(squared_error, F.sum("months")))).alias(
            "scatter_factor"
        ),
    )
