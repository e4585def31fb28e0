"""Queries on the rates fact table that break down a market's growth by region, state and industry."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import (
    concentration,
    contribution,
    imputation,
    segments,
    weighting,
)
from tillscope.sources.tables import read_rates, read_table


def contribution_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of monthly positive growth, by industry and overall."""
    return contribution.compute_shares_by_region(read_rates(spark, data_dir))


def contribution_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's share of monthly positive growth."""
    return contribution.compute_shares_by_industry(read_rates(spark, data_dir))


def contribution_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly positive growth by region, by state and by industry, for a single stacked bar chart."""
    return contribution.compute_shares_by_dimension(read_rates(spark, data_dir))


def period_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their share of each half-year's positive growth."""
    return contribution.compute_shares_by_half_year(read_rates(spark, data_dir))


def top_industry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry that contributes the most growth in each month and its percentage share."""
    return contribution.get_top_industry(read_rates(spark, data_dir))


def growth_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count growing, flat and declining states, and compare total contraction with total growth."""
    return contribution.compute_growth_breadth(read_rates(spark, data_dir))


def contribution_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare signed and positive-only contributions for each month."""
    return concentration.method_sensitivity(read_rates(spark, data_dir))


def weighted_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's share of growth, both unweighted and weighted by prior-year sales."""
    return weighting.compute_weighted_contribution(
        read_rates(spark, data_dir), read_table(spark, data_dir, "state_sales")
    )


def fill_suppressed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each suppressed rate from the typical rates for its state and month."""
    return imputation.impute_suppressed_rates(read_rates(spark, data_dir))


def state_growth_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the states of all markets into four segments by yearly growth relative to their market."""
    return segments.cluster_states_by_growth(
        segments.compute_yearly_growth_gaps(read_rates(spark, data_dir))
    )
