"""Queries that measure the concentration of a market's growth across states and its change over time."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import concentration, narratives, weighting
from tillscope.sources.tables import read_rates, read_table


def top_n_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states' percentage share of each month's positive growth."""
    return concentration.top5_share(read_rates(spark, data_dir))


def top_n_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by growth in each month."""
    return concentration.leading_states(read_rates(spark, data_dir))


def top_n_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top-five and top-ten percentage shares of positive growth, by industry and overall."""
    return concentration.share_trend(read_rates(spark, data_dir))


def top_vs_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five states' share of positive growth with that of the remaining states."""
    return concentration.top5_vs_rest(read_rates(spark, data_dir))


def concentration_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states in each market's latest month, by industry and overall."""
    return concentration.latest_leaders(read_rates(spark, data_dir))


def concentration_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in the top-five share and its direction."""
    return concentration.concentration_change(read_rates(spark, data_dir))


def risk_callout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence summary of each market's latest top-five share and its trend."""
    return narratives.build_risk_callouts(
        concentration.concentration_change(read_rates(spark, data_dir))
    )


def concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Herfindahl-Hirschman index (HHI) over all states, for comparing markets of any size."""
    return concentration.concentration_index(read_rates(spark, data_dir))


def weighted_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales-weighted and unweighted growth concentration across states."""
    shares = weighting.compute_weighted_contribution(
        read_rates(spark, data_dir), read_table(spark, data_dir, "state_sales")
    )
    return weighting.compute_weighted_concentration(shares)


def growth_dependency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the top five states' positive growth to that of all other states."""
    return concentration.dependency_ratio(read_rates(spark, data_dir))


def driver_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's number of months in the top five and its longest consecutive streak."""
    return concentration.leader_persistence(read_rates(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states' month-over-month transitions between growth tiers."""
    return concentration.tier_transitions(read_rates(spark, data_dir))
