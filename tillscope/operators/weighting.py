"""State growth contributions weighted by prior-year sales."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillscope.functions.months import year_of
from tillscope.functions.numbers import positive_part, round_stable
from tillscope.operators.concentration import TOP_STATE_COUNT
from tillscope.operators.contribution import PEER_GROUP_KEYS
from tillscope.schemas import MARKET_MONTH_KEY, RATE_KEY, RATE_SERIES_KEY
from tillscope.settings import ALL_INDUSTRIES
from tillscope.skew import (
    broadcast_if_small,
    transform_by_market_skew,
    repartition_for_aggregation,
    get_repartition_args,
    skew_join,
    top_n_per_group,
)
from tillscope.storage import materialize

# Growth amounts are in millions, so six decimal places rounds to whole currency units.
_AMOUNT_SCALE = 6

# On rate rows, "year" is the prior year, whose sales provide the weight.
_MARKET_YEAR_KEY = ["market_id", "year"]
_SERIES_YEAR_KEY = [*RATE_SERIES_KEY, "year"]


def compute_weighted_contribution(rates: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each state's share of positive growth, both weighted by prior-year sales and unweighted.

    ``weighted_growth`` is prior-year sales times the mean rate. It and ``weight`` are null if there is no
    rate or no positive sales. ``All Industries`` sums a state's industries before clipping at zero, so
    declines offset growth in that total. ``shift_pp`` is the weighted minus the unweighted share, in
    percentage points.
    """
    rates_with_year = rates.select(
        *RATE_KEY, "region", "yoy_pct", (year_of("date") - 1).alias("year")
    )
    weights = (
        sales.filter("sales_amount > 0")
        .select(*_SERIES_YEAR_KEY, "sales_amount")
        .dropna(subset=_SERIES_YEAR_KEY)
    )
    rates_and_weights = rates_with_year.unionByName(weights, allowMissingColumns=True)
    partitions = get_repartition_args(rates.sparkSession, rates_and_weights.count())
    state_growth = transform_by_market_skew(
        rates_and_weights,
        rates_and_weights.select(*_MARKET_YEAR_KEY),
        ordinary=partial(_weight_with_windows, partitions=partitions),
        hot=partial(_weight_with_joins, partitions=partitions),
    )
    weighted_share = F.try_divide(positive_part("weighted_growth"), "all_gains")
    unweighted_share = F.try_divide("pos_yoy", "all_growth")
    return state_growth.select(
        *RATE_KEY,
        "weight",
        "weighted_growth",
        weighted_share.alias("weighted_share"),
        unweighted_share.alias("unweighted_share"),
        round_stable(100 * (weighted_share - unweighted_share)).alias("shift_pp"),
    )


def compute_weighted_concentration(shares: DataFrame) -> DataFrame:
    """Compute the weighted and unweighted top-five share and Herfindahl index per month and industry.

    ``shares`` comes from :func:`compute_weighted_contribution`. Each basis is ranked separately, and its
    metrics are null if it has no positive growth. ``weighted_states`` counts states with a non-null weight.
    """
    bases = ["weighted", "unweighted"]
    state_shares = shares.withColumnsRenamed(
        {f"{basis}_share": basis for basis in bases}
    )
    hhi_stats = state_shares.groupBy(*PEER_GROUP_KEYS).agg(
        F.count("*").alias("state_count"),
        F.count("weight").alias("weighted_states"),
        *[F.sum(F.col(basis) ** 2).alias(f"{basis}_hhi") for basis in bases],
    )
    positive_shares = state_shares.unpivot(
        PEER_GROUP_KEYS, bases, "basis", "share"
    ).filter("share > 0")
    top_shares = top_n_per_group(
        positive_shares,
        [*PEER_GROUP_KEYS, "basis"],
        [F.desc("share")],
        TOP_STATE_COUNT,
        "rank",
    )
    top_share_exprs = {
        f"{basis}_top5_pct": F.sum(F.when(F.col("basis") == basis, F.col("share")))
        for basis in bases
    }
    top_totals = top_shares.groupBy(*PEER_GROUP_KEYS).agg(
        *[
            round_stable(100 * share).alias(name)
            for name, share in top_share_exprs.items()
        ]
    )
    shift = round_stable(F.col("weighted_top5_pct") - F.col("unweighted_top5_pct"))
    # A left join would add not-null filters to one side, preventing shuffle exchange reuse.
    return hhi_stats.join(top_totals, PEER_GROUP_KEYS, "full").withColumn(
        "shift_pp", shift
    )


def _weight_with_windows(rows: DataFrame, partitions: list[int]) -> DataFrame:
    """Compute weighted growth and peer totals with windows that share one shuffle by market and year."""
    partitioned = rows.repartition(*partitions, *_MARKET_YEAR_KEY).withColumns(
        _rate_exprs()
    )
    peer_window = Window.partitionBy(*PEER_GROUP_KEYS, "year")
    has_peer_key = (
        F.col("market_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("industry").isNotNull()
    )
    total_exprs = {
        name: F.when(has_peer_key, expr.over(peer_window))
        for name, expr in _peer_total_exprs().items()
    }
    return _compute_state_growth(partitioned).withColumns(total_exprs)


def _weight_with_joins(rows: DataFrame, partitions: list[int]) -> DataFrame:
    """Pre-aggregate duplicate keys, compute weighted growth per state, and join the peer totals back.

    Used for skewed markets, so that no task has to process an entire peer group.
    """
    grouped = repartition_for_aggregation(rows, partitions, _SERIES_YEAR_KEY).groupBy(
        *_SERIES_YEAR_KEY, "date", "region", "sales_amount"
    )
    aggregated = grouped.agg(
        *[F.sum(expr).alias(name) for name, expr in _rate_exprs().items()]
    )
    state_growth = materialize(
        _compute_state_growth(
            aggregated.repartition(*partitions, *_MARKET_YEAR_KEY, "state")
        )
    )
    peer_totals = state_growth.groupBy(*PEER_GROUP_KEYS).agg(
        *[expr.alias(name) for name, expr in _peer_total_exprs().items()]
    )
    return skew_join(state_growth, broadcast_if_small(peer_totals), PEER_GROUP_KEYS)


def _compute_state_growth(rates_and_weights: DataFrame) -> DataFrame:
    """Compute ``pos_yoy``, ``weight`` and ``weighted_growth`` per rate key and across each state's industries."""
    series_window = Window.partitionBy(*_SERIES_YEAR_KEY).orderBy("date")
    mean_rates = rates_and_weights.withColumns(
        {
            "amount": F.max("sales_amount").over(_unbounded_frame(series_window)),
            "rate": _mean_rate_over_ties(series_window),
            "key_growth": F.sum("pos_yoy").over(_tied_rows_frame(series_window)),
            "heads_key": _is_first_tied_row(series_window),
        }
    ).filter(F.col("sales_amount").isNull())

    # Populate values only on the first row of each key or region to avoid double counting.
    state_window = Window.partitionBy(*MARKET_MONTH_KEY, "year", "state").orderBy(
        "region"
    )
    weight = F.when(F.col("heads_key") & F.col("rate").isNotNull(), F.col("amount"))
    weighted_rates = mean_rates.withColumns(
        {
            "weight": weight,
            "weighted_growth": weight * F.col("rate") / 100,
            "region_rate": round_stable(
                F.when(
                    _is_first_tied_row(state_window), _mean_rate_over_ties(state_window)
                )
            ),
        }
    )
    industry_struct = F.struct(
        "industry",
        F.col("key_growth").alias("pos_yoy"),
        "weight",
        "weighted_growth",
        "heads_key",
    )
    metric_exprs = {
        "pos_yoy": positive_part("region_rate"),
        "weight": "weight",
        "weighted_growth": "weighted_growth",
    }
    all_industries_struct = F.struct(
        F.lit(ALL_INDUSTRIES).alias("industry"),
        *[
            F.sum(expr).over(_unbounded_frame(state_window)).alias(name)
            for name, expr in metric_exprs.items()
        ],
        (F.row_number().over(state_window) == 1).alias("heads_key"),
    )
    return (
        weighted_rates.withColumn("overall", all_industries_struct)
        .select(
            *MARKET_MONTH_KEY,
            "year",
            "state",
            F.inline(F.array(industry_struct, "overall")),
        )
        .filter("heads_key")
        .drop("heads_key")
        .withColumn("weighted_growth", F.round("weighted_growth", _AMOUNT_SCALE))
    )


def _rate_exprs() -> dict[str, Column]:
    rate = F.col("yoy_pct")
    return {
        "rate_sum": rate,
        "rate_count": rate.isNotNull().cast("long"),
        "pos_yoy": positive_part(rate),
    }


def _peer_total_exprs() -> dict[str, Column]:
    return {
        "all_gains": F.sum(positive_part("weighted_growth")),
        "all_growth": F.sum("pos_yoy"),
    }


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _tied_rows_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to rows with the same ordering value as the current row."""
    return window.rangeBetween(Window.currentRow, Window.currentRow)


def _is_first_tied_row(window: WindowSpec) -> Column:
    return F.row_number().over(window) == F.rank().over(window)


def _mean_rate_over_ties(window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum("rate_sum").over(_tied_rows_frame(window)),
        F.sum("rate_count").over(_tied_rows_frame(window)),
    )
