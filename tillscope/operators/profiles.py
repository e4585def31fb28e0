"""Profile the rates fact table using mergeable sketches, whose size is independent of data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.months import year_of
from tillscope.schemas import MARKET_INDUSTRY_KEY

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
_SKETCH_SIZE_LOG2 = 14


def estimate_rate_quantiles(rates: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of rates per market and industry."""
    quantiles = F.percentile_approx(
        "yoy_pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        rates.filter(F.col("yoy_pct").isNotNull())
        .groupBy(*MARKET_INDUSTRY_KEY)
        .agg(
            F.count("*").alias("value_count"),
            F.min("yoy_pct").alias("yoy_min"),
            F.max("yoy_pct").alias("yoy_max"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_reporting_coverage(rates: DataFrame) -> DataFrame:
    """Estimate distinct counts of markets and of reporting, growing and suppressed states per year and industry."""

    def approx_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_SIZE_LOG2))

    state_hash = F.xxhash64("market_id", "state")
    rate = F.col("yoy_pct")
    return rates.groupBy(year_of("date").alias("year"), "industry").agg(
        F.count("*").alias("row_count"),
        approx_distinct(F.col("market_id")).alias("markets"),
        approx_distinct(state_hash).alias("states"),
        approx_distinct(F.when(rate > 0, state_hash)).alias("growing_states"),
        approx_distinct(F.when(rate.isNull(), state_hash)).alias("suppressed_states"),
    )
