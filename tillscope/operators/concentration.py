"""Metrics for how concentrated growth is among the top states.

Most metrics need only each group's totals and top-N rows. Both are reduced map-side before the
shuffle, so a market with millions of states needs no special skew handling.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import month_from_index, month_index, lag_months
from tillscope.functions.numbers import (
    null_to_zero,
    percent,
    positive_part,
    round_stable,
)
from tillscope.operators.contribution import (
    LAST_TIERED_RANK,
    PEER_GROUP_KEYS,
    build_growth_panel,
    growth_rank_order,
    rank_to_tier,
)
from tillscope.operators.periods import filter_latest_month
from tillscope.schemas import MARKET_MONTH_KEY, MARKET_STATE_KEY
from tillscope.skew import (
    SkewSafeWindow,
    Transform,
    transform_by_market_skew,
    skew_join,
    top_n_per_group,
)

# Number of top states whose growth share is the headline concentration metric.
TOP_STATE_COUNT = 5
TREND_TOP_N_SIZES = (5, 10)

# A sum of rates this close to zero is numerical noise and is not a meaningful denominator.
_NEGLIGIBLE_SUM = 1e-6


def state_growth(rates: DataFrame) -> DataFrame:
    """Average ``yoy_pct`` across industries per market, month and state, and add ``pos_yoy``."""
    means = rates.groupBy(*MARKET_MONTH_KEY, "state").agg(
        round_stable(F.avg("yoy_pct")).alias("yoy_pct")
    )
    return means.withColumn("pos_yoy", positive_part("yoy_pct"))


def top_shares(
    growth: DataFrame, keys: list[str], sizes: Sequence[int] = (TOP_STATE_COUNT,)
) -> DataFrame:
    """Compute each group's totals and the growth share of its top-N rows by ``pos_yoy``.

    Returns ``row_count``, ``growing_rows`` and ``total_growth``, plus ``top{n}_growth`` and
    ``top{n}_share_pct`` for each ``n`` in ``sizes``.
    """
    top_rows = top_n_per_group(
        growth.filter("pos_yoy > 0"), keys, [F.desc("pos_yoy")], max(sizes), "rank"
    )
    sums = top_rows.groupBy(*keys).agg(*_top_sums(sizes))
    return _with_top_shares(
        _join_summary_and_detail(_aggregate_group_totals(growth, keys), sums, keys),
        sizes,
    )


def _top_sums(sizes: Sequence[int]) -> list[Column]:
    return [
        F.sum(F.when(F.col("rank") <= n, F.col("pos_yoy"))).alias(f"top{n}_growth")
        for n in sizes
    ]


def _with_top_shares(sums: DataFrame, sizes: Sequence[int]) -> DataFrame:
    result = sums
    for n in sizes:
        # If the top n include every growing row, reuse the total so that the share is exactly 100.
        top_growth = F.when(
            F.col("growing_rows") <= n, F.col("total_growth")
        ).otherwise(F.col(f"top{n}_growth"))
        result = result.withColumns(
            {
                f"top{n}_growth": top_growth,
                f"top{n}_share_pct": percent(top_growth, "total_growth"),
            }
        )
    return result


def top5_share(rates: DataFrame) -> DataFrame:
    """Compute ``state_count`` and ``top5_share_pct`` per market and month. The share is null if no state grows."""
    shares = top_shares(state_growth(rates), MARKET_MONTH_KEY)
    return shares.select(
        *MARKET_MONTH_KEY, F.col("row_count").alias("state_count"), "top5_share_pct"
    )


def share_trend(
    rates: DataFrame,
    sizes: Sequence[int] = TREND_TOP_N_SIZES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute the top states' monthly growth share, per industry and across all industries."""

    def aggregate_ranked(panel: DataFrame) -> DataFrame:
        return _with_top_shares(
            _aggregate_group_totals(panel, PEER_GROUP_KEYS, *_top_sums(sizes)), sizes
        )

    shares = _summarize_panel(
        rates,
        only,
        aggregate_ranked,
        partial(top_shares, keys=PEER_GROUP_KEYS, sizes=sizes),
    )
    return shares.select(
        *PEER_GROUP_KEYS, "row_count", *[f"top{n}_share_pct" for n in sizes]
    )


def top5_vs_rest(rates: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Split states into ``Top5`` and ``Rest`` buckets, with row counts and growth share for each."""

    def build_bucket(
        name: str, row_count: Column, growing_count: Column, growth: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("bucket"),
            row_count.alias("row_count"),
            growing_count.alias("growing_rows"),
            F.try_divide(growth, F.col("top5_growth") + F.col("rest_growth")).alias(
                "share"
            ),
        )

    row_count = F.col("row_count")
    growing_count = F.col("growing_rows")
    top_count = F.least(row_count, F.lit(TOP_STATE_COUNT))
    top_growing_count = F.least(growing_count, F.lit(TOP_STATE_COUNT))
    buckets = F.array(
        build_bucket("Top5", top_count, top_growing_count, F.col("top5_growth")),
        build_bucket(
            "Rest",
            row_count - top_count,
            growing_count - top_growing_count,
            F.col("rest_growth"),
        ),
    )
    shares = _summarize_panel(
        rates,
        only,
        _aggregate_ranked_top5_and_rest,
        partial(_aggregate_top5_and_rest, keys=PEER_GROUP_KEYS),
    )
    return shares.select(*PEER_GROUP_KEYS, F.inline(buckets)).filter("row_count > 0")


def _summarize_panel(
    rates: DataFrame,
    only: DataFrame | None,
    aggregate_ranked: Transform,
    aggregate_unranked: Transform,
) -> DataFrame:
    """Aggregate the growth panel with ``aggregate_unranked`` or the equivalent ``aggregate_ranked``.

    ``aggregate_ranked`` requires a ``rank`` column. A panel filtered by ``only`` consists largely of
    ``All Industries`` means. Averaging spreads these across partitions, so map-side aggregation gets less
    effective as the task count grows. Non-skewed markets are therefore shuffled once and fully ranked.
    """
    panel = build_growth_panel(rates, only)
    if only is None:
        return aggregate_unranked(panel)
    rank = F.row_number().over(
        Window.partitionBy(*PEER_GROUP_KEYS).orderBy(F.desc("pos_yoy"))
    )
    return transform_by_market_skew(
        panel,
        rates.select(*MARKET_MONTH_KEY),
        ordinary=lambda df: aggregate_ranked(df.withColumn("rank", rank)),
        hot=aggregate_unranked,
    )


def dependency_ratio(rates: DataFrame) -> DataFrame:
    """Compute the ratio of the top five states' growth to the combined growth of all other states."""
    return _aggregate_top5_and_rest(state_growth(rates), MARKET_MONTH_KEY).select(
        *MARKET_MONTH_KEY,
        F.col("growing_rows").alias("growing_states"),
        "top5_growth",
        "rest_growth",
        F.try_divide("top5_growth", "rest_growth").alias("dependency_ratio"),
    )


def _aggregate_top5_and_rest(growth: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``row_count``, ``growing_rows``, ``top5_growth`` and ``rest_growth`` per group.

    The rest is summed directly: subtracting the top five from the total would lose precision if one rate is huge.
    """
    top_rows = top_n_per_group(
        growth, keys, [F.desc("pos_yoy")], TOP_STATE_COUNT, "rank"
    )
    top_stats = top_rows.groupBy(*keys).agg(
        F.min("pos_yoy").alias("edge"), F.sum("pos_yoy").alias("top5_growth")
    )
    rate, cutoff = F.col("pos_yoy"), F.col("edge")
    excess_tie_count = F.greatest(
        F.count_if(rate >= cutoff) - TOP_STATE_COUNT, F.lit(0)
    )
    return (
        skew_join(growth, top_stats, keys)
        .groupBy(*keys, "top5_growth")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(rate > 0).alias("growing_rows"),
            (
                null_to_zero(F.sum(F.when(rate < cutoff, rate)))
                + excess_tie_count * F.max(cutoff)
            ).alias("rest_growth"),
        )
    )


def _aggregate_ranked_top5_and_rest(panel: DataFrame) -> DataFrame:
    """Equivalent of :func:`_aggregate_top5_and_rest` for peer groups that already have a ``rank`` column."""
    rate = F.col("pos_yoy")
    is_top5 = F.col("rank") <= TOP_STATE_COUNT
    return panel.groupBy(*PEER_GROUP_KEYS).agg(
        F.sum(F.when(is_top5, rate)).alias("top5_growth"),
        F.count("*").alias("row_count"),
        F.count_if(rate > 0).alias("growing_rows"),
        null_to_zero(F.sum(F.when(~is_top5, rate))).alias("rest_growth"),
    )


def classify_direction(change: Column) -> Column:
    """Label a change in concentration as ``rising``, ``falling`` or ``flat``."""
    return (
        F.when(change > 0, "rising")
        .when(change < 0, "falling")
        .when(change == 0, "flat")
    )


def concentration_change(rates: DataFrame) -> DataFrame:
    """Compute the year-over-year change in top-five share, in percentage points and as a direction."""
    return (
        top5_share(rates)
        .drop("state_count")
        .withColumn("prior_share_pct", lag_months("top5_share_pct", 12, ["market_id"]))
        .withColumn(
            "change_pp",
            round_stable(F.col("top5_share_pct") - F.col("prior_share_pct")),
        )
        .withColumn("direction", classify_direction(F.col("change_pp")))
    )


def leading_states(rates: DataFrame, top_n: int = TOP_STATE_COUNT) -> DataFrame:
    """Return each month's ``top_n`` states by growth, with their percentage of the month's total growth."""
    growth = state_growth(rates)
    top_states = _join_summary_and_detail(
        _get_monthly_top_states(growth, top_n),
        _aggregate_group_totals(growth, MARKET_MONTH_KEY),
        MARKET_MONTH_KEY,
    )
    return top_states.select(
        *MARKET_MONTH_KEY,
        "state_rank",
        "state",
        "pos_yoy",
        percent("pos_yoy", "total_growth").alias("share_pct"),
    )


def latest_leaders(rates: DataFrame) -> DataFrame:
    """Return the top ten states in each market's latest month, with individual and cumulative shares."""
    return ranked_leaders(build_growth_panel(filter_latest_month(rates)))


def ranked_leaders(panel: DataFrame) -> DataFrame:
    """Return the top ten rows per peer group of a growth panel, with individual and cumulative shares."""
    top_rows = top_n_per_group(
        panel, PEER_GROUP_KEYS, growth_rank_order(), LAST_TIERED_RANK, "state_rank"
    )
    cumulative_growth = F.sum("pos_yoy").over(
        Window.partitionBy(*PEER_GROUP_KEYS).orderBy("state_rank")
    )
    return _join_summary_and_detail(
        top_rows.withColumn("so_far", cumulative_growth),
        _aggregate_group_totals(panel, PEER_GROUP_KEYS),
        PEER_GROUP_KEYS,
    ).select(
        *PEER_GROUP_KEYS,
        "state_rank",
        "state",
        "region",
        percent("pos_yoy", "total_growth").alias("share_pct"),
        percent(F.least("so_far", "total_growth"), "total_growth").alias(
            "cumulative_pct"
        ),
        rank_to_tier("state_rank").alias("topn_flag"),
    )


def concentration_index(rates: DataFrame) -> DataFrame:
    """Compute the monthly Herfindahl index of state shares, its inverse, and how many states make up half of growth."""
    growth_window = SkewSafeWindow(
        keys=MARKET_MONTH_KEY,
        order=[F.desc("pos_yoy")],
        running_sums={"so_far": "pos_yoy"},
        totals={"total_growth": "pos_yoy"},
    )
    growth = state_growth(rates).select(*MARKET_MONTH_KEY, "pos_yoy")
    ranked = growth_window.add_to(growth, rates.select(*MARKET_MONTH_KEY))
    hhi = F.sum(F.try_divide("pos_yoy", "total_growth") ** 2)
    reaches_half = round_stable(F.try_divide("so_far", "total_growth")) >= 0.5
    return ranked.groupBy(*MARKET_MONTH_KEY).agg(
        F.count("*").alias("state_count"),
        hhi.alias("hhi"),
        F.try_divide(F.lit(1.0), hhi).alias("effective_states"),
        F.min(F.when(reaches_half, F.col("position"))).alias("states_for_half"),
    )


def leader_persistence(rates: DataFrame) -> DataFrame:
    """Count each state's months of growth and months in the top five, and find its longest top-five streak."""
    growth = state_growth(rates)
    month_counts = growth.groupBy(*MARKET_STATE_KEY).agg(
        F.count("*").alias("months_present"),
        F.count_if(F.col("pos_yoy") > 0).alias("months_growing"),
    )
    top_states = _get_monthly_top_states(
        growth.filter("pos_yoy > 0"), TOP_STATE_COUNT
    ).withColumn("month", month_index("date"))
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*MARKET_STATE_KEY).orderBy("month")
    )
    runs = (
        top_states.withColumn("run_id", run_id)
        .groupBy(*MARKET_STATE_KEY, "run_id")
        .agg(F.count("*").alias("length"), F.min("month").alias("start"))
    )
    run_stats = runs.groupBy(*MARKET_STATE_KEY).agg(
        F.sum("length").alias("months_top5"),
        F.max("length").alias("longest_run"),
        month_from_index(F.min_by("start", F.struct(-F.col("length"), "start"))).alias(
            "run_start"
        ),
    )
    return _join_summary_and_detail(month_counts, run_stats, MARKET_STATE_KEY).fillna(
        0, ["months_top5", "longest_run"]
    )


def tier_transitions(rates: DataFrame) -> DataFrame:
    """Compute tier transition counts and shares between consecutive calendar months, including unchanged tiers."""
    growth = state_growth(rates)
    join_keys = [*MARKET_MONTH_KEY, "state"]
    ranks = _get_monthly_top_states(growth, LAST_TIERED_RANK).select(
        *join_keys, "state_rank"
    )
    tiers = _join_summary_and_detail(growth, ranks, join_keys).withColumn(
        "to_tier", rank_to_tier("state_rank")
    )
    transitions = (
        tiers.withColumn("from_tier", lag_months("to_tier", 1, MARKET_STATE_KEY))
        .filter(F.col("from_tier").isNotNull())
        .groupBy("market_id", "from_tier", "to_tier")
        .agg(F.count("*").alias("moves"))
    )
    from_tier_total = F.sum("moves").over(Window.partitionBy("market_id", "from_tier"))
    return transitions.withColumn("share", F.col("moves") / from_tier_total)


def method_sensitivity(rates: DataFrame) -> DataFrame:
    """Compare positive-only and signed contributions per month by top-five share, overlap and correlation.

    A signed contribution is a rate divided by the sum of all rates. When that sum is negative, the steepest
    declines contribute most.
    """
    growth = state_growth(rates)
    rate = F.col("yoy_pct")
    floored_rate = F.col("pos_yoy")
    floored_or_null = F.when(rate.isNotNull(), floored_rate)
    monthly_stats = growth.groupBy(*MARKET_MONTH_KEY).agg(
        F.count(rate).alias("state_count"),
        _null_if_negligible(F.sum(floored_rate)).alias("positive_sum"),
        _null_if_negligible(F.sum(rate)).alias("signed_sum"),
        F.when(
            F.min(floored_or_null) < F.max(floored_or_null),
            F.try_divide(
                F.covar_pop(floored_or_null, rate),
                F.stddev_pop(floored_or_null) * F.stddev_pop(rate),
            ),
        ).alias("rate_correlation"),
    )

    # The sign of the monthly sum is not known yet, so rank states in both directions.
    scores = {"floored": floored_rate, "highest": rate, "lowest": -rate}
    score_map = F.create_map(
        *[expr for name, score in scores.items() for expr in (F.lit(name), score)]
    )
    scored = growth.filter(rate.isNotNull()).select(
        *MARKET_MONTH_KEY, "state", F.explode(score_map).alias("ranking", "score")
    )
    top_states = (
        top_n_per_group(
            scored,
            [*MARKET_MONTH_KEY, "ranking"],
            [F.desc("score"), "state"],
            TOP_STATE_COUNT,
            "rank",
        )
        .groupBy(*MARKET_MONTH_KEY)
        .pivot("ranking", list(scores))
        .agg(F.sum("score").alias("sum"), F.collect_list("state").alias("states"))
    )

    is_expanding = F.col("signed_sum") > 0
    signed_top_sum = F.when(is_expanding, F.col("highest_sum")).otherwise(
        -F.col("lowest_sum")
    )
    signed_top_states = F.when(is_expanding, F.col("highest_states")).otherwise(
        F.col("lowest_states")
    )
    overlap = F.size(F.array_intersect("floored_states", signed_top_states)).cast(
        "long"
    )
    both_defined = F.col("positive_sum").isNotNull() & F.col("signed_sum").isNotNull()
    return _join_summary_and_detail(monthly_stats, top_states, MARKET_MONTH_KEY).select(
        *MARKET_MONTH_KEY,
        "state_count",
        percent("floored_sum", "positive_sum").alias("top5_positive_pct"),
        percent(signed_top_sum, "signed_sum").alias("top5_signed_pct"),
        F.when(both_defined, overlap).alias("top5_overlap"),
        F.when(both_defined, F.signum("signed_sum") * F.col("rate_correlation")).alias(
            "correlation"
        ),
    )


def _null_if_negligible(total: Column) -> Column:
    return F.when(F.abs(total) > _NEGLIGIBLE_SUM, total)


def _aggregate_group_totals(
    growth: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return growth.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("pos_yoy") > 0).alias("growing_rows"),
        F.sum("pos_yoy").alias("total_growth"),
        *extra_aggs,
    )


def _get_monthly_top_states(growth: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(
        growth, MARKET_MONTH_KEY, [F.desc("pos_yoy"), "state"], top_n, "state_rank"
    )


def _join_summary_and_detail(
    summary: DataFrame, detail: DataFrame, keys: list[str]
) -> DataFrame:
    """Join two DataFrames derived from the same source, where ``summary`` contains every join key.

    A left join would be correct, but Catalyst would add not-null filters to one side only. A full outer join
    keeps the common subplan identical, so both sides reuse the scan and the first shuffle.
    """
    return summary.join(detail, keys, "full")
