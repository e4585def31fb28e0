"""Impute suppressed rates, which the contribution mart would otherwise treat as zero growth.

Within a market and industry, a rate is modelled as a state effect plus a month effect, fitted by least
squares. A market may have millions of states but has few months. Given the month effects, a state's
effect is its mean residual, so the state effects can be eliminated: each state adds a term to one small
linear system in the month effects. That system is solved directly, so convergence is not a concern.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.months import month_from_index, month_index
from tillscope.functions.numbers import null_to_zero
from tillscope.operators import month_effects
from tillscope.schemas import MARKET_INDUSTRY_KEY, RATE_SERIES_KEY
from tillscope.settings import VALID_RATE_RANGE, RateRange
from tillscope.skew import (
    Transform,
    transform_by_market_skew,
    repartition_for_aggregation,
    get_repartition_args,
    skew_join,
)
from tillscope.storage import materialize

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(month_effects)

# States in a skewed market are hashed into this many salt buckets, whose normal equations are then summed.
_SKEW_SALT_BUCKETS = 1024

_NORMAL_EQUATIONS_SCHEMA = (
    "market_id BIGINT, industry STRING, months ARRAY<INT>, counts ARRAY<DOUBLE>, "
    "matrix ARRAY<DOUBLE>, target ARRAY<DOUBLE>"
)
_EFFECTS_SCHEMA = (
    "market_id BIGINT, industry STRING, months ARRAY<INT>, counts ARRAY<DOUBLE>, "
    "effects ARRAY<DOUBLE>, clusters ARRAY<INT>"
)


def impute_suppressed_rates(
    rates: DataFrame, plausible: RateRange = VALID_RATE_RANGE
) -> DataFrame:
    """Return an ``estimate`` and its supporting observation counts for each key that has only null rates.

    Out-of-range rates are excluded from the fit. The estimate is null unless the key's state and month
    are connected in the bipartite state-month graph whose edges are the observations.
    """
    rate = F.col("yoy_pct")
    cells = rates.select(
        *RATE_SERIES_KEY,
        month_index("date").alias("month"),
        F.when(plausible.contains(rate), 1).otherwise(0).cast("long").alias("count"),
        F.when(plausible.contains(rate), rate).alias("sum"),
        rate.isNotNull().alias("is_rated"),
    )
    partitions = get_repartition_args(rates.sparkSession, rates.count())
    return transform_by_market_skew(
        cells,
        rates.select(*MARKET_INDUSTRY_KEY),
        ordinary=lambda df: _compute_estimates(df, _fit_unsalted, partitions),
        hot=lambda df: _compute_estimates(
            _aggregate_monthly_cells(df, partitions), _fit_salted, partitions
        ),
    )


def _compute_estimates(
    cells: DataFrame, fit: Transform, partitions: list[int]
) -> DataFrame:
    series = materialize(
        _collect_state_series(cells.repartition(*partitions, *RATE_SERIES_KEY))
    )
    fitted_effects = fit(series.filter(F.size("months") > 0))
    fit_by_month = F.map_from_arrays(
        "months", F.arrays_zip("counts", "effects", "clusters")
    )
    incomplete_series = series.filter(F.size("suppressed") > 0)
    series_with_fit = skew_join(
        incomplete_series,
        fitted_effects.select(*MARKET_INDUSTRY_KEY, fit_by_month.alias("fit")),
        MARKET_INDUSTRY_KEY,
    )

    def get_month_fit(month: Column) -> Column:
        return F.try_element_at("fit", month)

    weighted_effects = F.zip_with(
        "months", "counts", lambda month, count: get_month_fit(month)["effects"] * count
    )
    state_effects = series_with_fit.withColumns(
        {
            "state_obs": _array_sum("counts").cast("long"),
            "state_effect": F.try_divide(
                _array_sum("sums") - _array_sum(weighted_effects), _array_sum("counts")
            ),
            "state_cluster": get_month_fit(F.get("months", 0))["clusters"],
        }
    )
    month_fit = get_month_fit(F.col("month"))
    is_connected = month_fit["clusters"] == F.col("state_cluster")
    return state_effects.withColumn("month", F.explode("suppressed")).select(
        "market_id",
        month_from_index("month").alias("date"),
        "state",
        "industry",
        "state_obs",
        null_to_zero(month_fit["counts"]).cast("long").alias("month_obs"),
        F.when(is_connected, F.col("state_effect") + month_fit["effects"]).alias(
            "estimate"
        ),
    )


def _aggregate_monthly_cells(cells: DataFrame, partitions: list[int]) -> DataFrame:
    """Pre-aggregate duplicate keys before collecting each series, as a skewed market can have arbitrarily many."""
    return (
        repartition_for_aggregation(cells, partitions, RATE_SERIES_KEY)
        .groupBy(*RATE_SERIES_KEY, "month")
        .agg(
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
            F.bool_or("is_rated").alias("is_rated"),
        )
    )


def _collect_state_series(cells: DataFrame) -> DataFrame:
    """Collect the observed months, counts and sums per state and industry, plus the months with only null rates."""
    month = F.col("month")
    is_observed = F.col("count") > 0
    series = cells.groupBy(*RATE_SERIES_KEY).agg(
        F.collect_list(F.when(is_observed, F.struct("month", "count", "sum"))).alias(
            "observed"
        ),
        F.collect_set(F.when(F.col("is_rated") & ~is_observed, month)).alias(
            "implausible"
        ),
        F.collect_set(F.when(~F.col("is_rated"), month)).alias("withheld"),
    )
    return series.select(
        *RATE_SERIES_KEY,
        *[
            F.col(f"observed.{name}").alias(f"{name}s")
            for name in ("month", "count", "sum")
        ],
        F.array_except("withheld", F.concat("observed.month", "implausible")).alias(
            "suppressed"
        ),
    )


def _fit_unsalted(series: DataFrame) -> DataFrame:
    return series.groupBy(*MARKET_INDUSTRY_KEY).applyInArrow(
        month_effects.fit_states, _EFFECTS_SCHEMA
    )


def _fit_salted(series: DataFrame) -> DataFrame:
    return (
        series.withColumn(
            "part", F.pmod(F.xxhash64("state"), F.lit(_SKEW_SALT_BUCKETS))
        )
        .groupBy(*MARKET_INDUSTRY_KEY, "part")
        .applyInArrow(month_effects.reduce_states, _NORMAL_EQUATIONS_SCHEMA)
        .groupBy(*MARKET_INDUSTRY_KEY)
        .applyInArrow(month_effects.fit_systems, _EFFECTS_SCHEMA)
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
