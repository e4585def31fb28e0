"""Market size, growth, industry mix and seasonality queries over the levels fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import seasonality, trends
from tillscope.sources.tables import read_levels


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each market's monthly sales across all industries."""
    return trends.compute_market_totals(read_levels(spark, data_dir))


def total_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's monthly sales with month-over-month and year-over-year growth in percent."""
    return trends.total_growth(read_levels(spark, data_dir))


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's growth over the prior calendar month and year, handling gaps and duplicate keys."""
    return trends.compute_calendar_growth(read_levels(spark, data_dir))


def growth_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's growth, growth volatility and peak sales month."""
    return trends.compute_growth_stability(read_levels(spark, data_dir))


def industry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact row's percentage share of its market's monthly sales."""
    return trends.industry_share(read_levels(spark, data_dir))


def industry_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each industry's sales share and the overall mix shift."""
    return trends.compute_industry_mix_shift(read_levels(spark, data_dir))


def industry_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by mean growth per market and year, and compute their gap to market growth."""
    return trends.compute_industry_momentum(read_levels(spark, data_dir))


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total sales to one row per month of the year and one column per year."""
    return seasonality.pivot_month_by_year(
        trends.compute_market_totals(read_levels(spark, data_dir)), "total_sales"
    )


def seasonality_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot year-over-year growth of total sales to one row per month of the year and one column per year."""
    return seasonality.pivot_month_by_year(
        trends.total_growth(read_levels(spark, data_dir)), "yoy_growth_pct"
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's seasonal index by month of the year, where the average month is 100."""
    return seasonality.compute_seasonal_index(read_levels(spark, data_dir))


def sales_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's seasonally adjusted annual growth factor and the residual spread around the trend."""
    return seasonality.fit_seasonal_trend(read_levels(spark, data_dir))
