"""Growth contributions by state, region and industry, computed from the rates fact table.

Contributions are *positive-only*: a rate is floored at zero and divided by the sum of the floored
rates. This keeps shares between 0 and 1 when net growth is near zero, at the cost of ignoring
contraction. :func:`compute_growth_breadth` and ``concentration.method_sensitivity`` quantify the effect.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.months import half_year
from tillscope.functions.numbers import percent, positive_part, round_stable
from tillscope.schemas import MARKET_INDUSTRY_KEY, MARKET_MONTH_KEY
from tillscope.settings import ALL_INDUSTRIES
from tillscope.skew import (
    SkewSafeWindow,
    already_stored,
    broadcast_if_small,
    transform_by_market_skew,
    filter_by_market,
    get_repartition_args,
    skew_join,
    sort_with_salt,
    top_n_per_group,
)
from tillscope.storage import materialize

# Keys of the group within which growth shares and state ranks are computed.
PEER_GROUP_KEYS = ["market_id", "date", "industry"]

# Maximum rank (inclusive) of each tier; all remaining ranks fall in the long tail.
TIERS = {"Top5": 5, "Top10": 10}
LONG_TAIL = "Other"
LAST_TIERED_RANK = max(TIERS.values())

# Sums over many rows are rounded to this many decimal places before comparison.
_SUM_SCALE = 6

_PANEL_COLUMNS = ["market_id", "date", "region", "state", "industry", "yoy_pct"]


def growth_rank_order() -> list[Column]:
    """Return the descending growth sort order. Many states tie at zero, so names break ties deterministically."""
    return [
        F.desc("pos_yoy"),
        F.asc("state"),
        F.asc_nulls_last("region"),
        F.asc_nulls_last("yoy_pct"),
    ]


def rank_to_tier(rank: ColumnOrName) -> Column:
    """Map a rank to its tier. A null rank maps to the long tail."""
    tiers = [
        F.when(as_column(rank) <= max_rank, name) for name, max_rank in TIERS.items()
    ]
    return F.coalesce(*tiers, F.lit(LONG_TAIL))


def roll_up_industries(rates: DataFrame) -> DataFrame:
    """Each state's mean rate per month, as rows of the industry ``All Industries``."""
    means = rates.groupBy(*MARKET_MONTH_KEY, "state", "region").agg(
        round_stable(F.avg("yoy_pct")).alias("yoy_pct")
    )
    return means.withColumn("industry", F.lit(ALL_INDUSTRIES)).select(*_PANEL_COLUMNS)


def build_growth_panel(rates: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The fact's rows and its ``All Industries`` rows, with ``pos_yoy``: the rate, floored last.

    ``only`` names the markets, months and industries that are needed. The fact is cut down to them before
    anything is averaged or shuffled.
    """
    industry_rates, rollup_rates = (
        (rates, rates) if only is None else filter_rates_by_peer_groups(rates, only)
    )
    panel = industry_rates.select(*_PANEL_COLUMNS).unionByName(
        roll_up_industries(rollup_rates)
    )
    return panel.withColumn("pos_yoy", positive_part("yoy_pct"))


def filter_rates_by_peer_groups(
    rates: DataFrame, peer_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The fact's rows for those peer groups that name one industry, and for those of ``All Industries``.

    ``groups`` should be cheap to read again. No copy of it is stored, so that two panels of the same
    groups are the same plan to Spark, and share their shuffle.
    """
    markets = _collect_months_by_industry(peer_groups)
    industry_rates, rollup_rates = (
        filter_by_market(
            rates,
            markets,
            F.array_contains(F.try_element_at("_months", industry), F.col("date")),
        )
        for industry in (F.col("industry"), F.lit(ALL_INDUSTRIES))
    )
    return industry_rates, rollup_rates


def _collect_months_by_industry(peer_groups: DataFrame) -> DataFrame:
    """Aggregate peer groups to one row per market, where ``_months`` maps each industry to its months."""
    industries = (
        peer_groups.dropna(subset="industry")
        .groupBy(*MARKET_INDUSTRY_KEY)
        .agg(F.collect_set("date").alias("months"))
    )
    months_by_industry = F.map_from_entries(
        F.collect_list(F.struct("industry", "months"))
    )
    return broadcast_if_small(
        industries.groupBy("market_id").agg(months_by_industry.alias("_months")),
        already_stored,
    )


def build_contribution_mart(
    rates: DataFrame, only: DataFrame | None = None, in_order: bool = False
) -> DataFrame:
    """Build the contribution mart: each panel row with its state and region growth shares and its tier.

    Shares are fractions, and are null for groups with no growth. ``region_contribution`` is repeated on
    every row of a region, so it must not be summed.

    Args:
        rates: The rates fact table.
        only: The markets, months and industries to compute. Defaults to all.
        in_order: Whether to sort each market's rows by month, industry and state for publishing.
    """
    partitions = (
        get_repartition_args(rates.sparkSession, rates.count()) if only is None else []
    )
    scored = transform_by_market_skew(
        build_growth_panel(rates, only),
        rates.select(*MARKET_MONTH_KEY),
        ordinary=partial(_score_with_windows, in_order=in_order, partitions=partitions),
        hot=partial(_score_with_joins, in_order=in_order),
    )
    return scored.select(
        *_PANEL_COLUMNS,
        "pos_yoy",
        F.try_divide("pos_yoy", "group_growth").alias("state_contribution"),
        F.try_divide("region_growth", "group_growth").alias("region_contribution"),
        rank_to_tier("state_rank").alias("topn_flag"),
    )


def _score_with_windows(
    panel: DataFrame, in_order: bool, partitions: list[int]
) -> DataFrame:
    """Add totals and ranks. One shuffle serves both windows and, with range partitioning, the output sort."""
    rank_window = Window.partitionBy(*PEER_GROUP_KEYS).orderBy(*growth_rank_order())
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Recomputing pos_yoy is cheaper than shuffling it alongside yoy_pct.
    df = panel.drop("pos_yoy")
    repartition = df.repartitionByRange if in_order else df.repartition
    scored = (
        repartition(*partitions, *PEER_GROUP_KEYS)
        .withColumn("pos_yoy", positive_part("yoy_pct"))
        .withColumn(
            "region_growth",
            F.sum("pos_yoy").over(Window.partitionBy(*PEER_GROUP_KEYS, "region")),
        )
        .withColumn("group_growth", F.sum("pos_yoy").over(group_window))
        .withColumn("state_rank", F.row_number().over(rank_window))
    )
    return (
        scored.sortWithinPartitions(*PEER_GROUP_KEYS, "state") if in_order else scored
    )


def _score_with_joins(panel: DataFrame, in_order: bool) -> DataFrame:
    """Compute each group's totals and top-N ranks and join them back, so that no task processes a whole group."""
    # Duplicate rows may straddle a tier boundary, so ranks are joined back on a materialized row id.
    panel_with_ids = materialize(
        panel.withColumn("row_id", F.monotonically_increasing_id())
    )
    ranks = top_n_per_group(
        panel_with_ids,
        PEER_GROUP_KEYS,
        growth_rank_order(),
        LAST_TIERED_RANK,
        "state_rank",
    ).select("row_id", "state_rank")
    # Wrap the region in a struct to make the join key null-safe.
    region_key = F.struct("region").alias("region_key")
    totals = (
        panel_with_ids.groupBy(*PEER_GROUP_KEYS, "region")
        .agg(F.sum("pos_yoy").alias("region_growth"))
        .withColumn(
            "group_growth",
            F.sum("region_growth").over(Window.partitionBy(*PEER_GROUP_KEYS)),
        )
        .select(*PEER_GROUP_KEYS, region_key, "region_growth", "group_growth")
    )
    ranked = panel_with_ids.select("*", region_key).join(
        broadcast_if_small(ranks), "row_id", "left"
    )
    scored = skew_join(
        ranked, broadcast_if_small(totals), [*PEER_GROUP_KEYS, "region_key"]
    ).drop("row_id", "region_key")
    return sort_with_salt(scored, [*PEER_GROUP_KEYS, "state"]) if in_order else scored


def rank_states_by_growth(rates: DataFrame) -> DataFrame:
    """Return every panel row with ``state_rank``, its growth rank within its peer group."""
    rank_window = SkewSafeWindow(
        PEER_GROUP_KEYS, growth_rank_order(), position="state_rank"
    )
    return rank_window.add_to(
        build_growth_panel(rates), rates.select(*MARKET_MONTH_KEY)
    )


def compute_shares_by_region(
    rates: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Compute each region's monthly growth and ``share``, per industry and across all industries."""

    def aggregate_regions(panel: DataFrame, state_count: Column) -> DataFrame:
        regions = panel.groupBy(*PEER_GROUP_KEYS, "region")
        sums = regions.agg(
            state_count.cast("long").alias("state_count"),
            F.sum("pos_yoy").alias("pos_yoy"),
        )
        return sums.withColumn("share", _share_within_group(PEER_GROUP_KEYS))

    def aggregate_non_skewed(panel: DataFrame) -> DataFrame:
        # A filtered panel is largely rollup rows, which are too spread out for map-side aggregation to help.
        # Repartition so that the sums and shares use a single shuffle.
        df = panel if only is None else panel.repartition(*PEER_GROUP_KEYS)
        # collect_set combines a small set of states map-side, whereas a distinct count shuffles every state.
        return aggregate_regions(df, F.size(F.collect_set("state")))

    return transform_by_market_skew(
        build_growth_panel(rates, only),
        rates.select(*MARKET_MONTH_KEY),
        ordinary=aggregate_non_skewed,
        hot=partial(aggregate_regions, state_count=F.count_distinct("state")),
    )


def compute_shares_by_industry(rates: DataFrame) -> DataFrame:
    """Compute each industry's monthly growth and ``share`` of its market's growth."""
    industries = rates.groupBy(*PEER_GROUP_KEYS).agg(
        F.sum(positive_part("yoy_pct")).alias("pos_yoy")
    )
    return industries.withColumn("share", _share_within_group(MARKET_MONTH_KEY))


def compute_shares_by_dimension(
    rates: DataFrame, dimensions: tuple[str, ...] = ("region", "state", "industry")
) -> DataFrame:
    """Break down monthly growth by several dimensions at once, with one row per ``dimension`` and ``member``."""
    dimension_name = F.coalesce(
        *[F.when(F.grouping(dimension) == 0, dimension) for dimension in dimensions]
    )
    growth = F.sum(positive_part("yoy_pct"))
    members = rates.groupingSets(
        [[*MARKET_MONTH_KEY, dimension] for dimension in dimensions],
        *MARKET_MONTH_KEY,
        *dimensions,
    ).agg(dimension_name.alias("dimension"), growth.alias("pos_yoy"))
    totals = rates.groupBy(*MARKET_MONTH_KEY).agg(growth.alias("total_growth"))
    return skew_join(members, totals, MARKET_MONTH_KEY).select(
        *MARKET_MONTH_KEY,
        "dimension",
        F.coalesce(*dimensions).alias("member"),
        "pos_yoy",
        F.try_divide("pos_yoy", "total_growth").alias("share"),
    )


def compute_shares_by_half_year(rates: DataFrame) -> DataFrame:
    """Rank regions by their share of each half-year's growth. Months are pooled, not averaged."""
    period_keys = ["market_id", "period", "industry"]
    regions = (
        build_growth_panel(rates)
        .withColumn("period", half_year("date"))
        .groupBy(*period_keys, "region")
        .agg(F.sum("pos_yoy").alias("pos_yoy"))
    )
    rank = F.rank().over(Window.partitionBy(*period_keys).orderBy(F.desc("pos_yoy")))
    return (
        regions.withColumn("share", _share_within_group(period_keys))
        .withColumn("pos_yoy", F.round("pos_yoy", _SUM_SCALE))
        .withColumn("region_rank", rank.cast("long"))
    )


def get_top_industry(rates: DataFrame) -> DataFrame:
    """Return each month's top industry and its percentage of market growth. Both are null if there is no growth."""
    sort_key = F.struct(-F.round("pos_yoy", _SUM_SCALE), "industry", "share")
    top_industry = F.min(F.when(F.col("share").isNotNull(), sort_key))
    return (
        compute_shares_by_industry(rates)
        .groupBy(*MARKET_MONTH_KEY)
        .agg(
            top_industry["industry"].alias("industry"),
            (top_industry["share"] * 100).alias("share_pct"),
            F.count("*").alias("industry_count"),
        )
    )


def compute_growth_breadth(rates: DataFrame) -> DataFrame:
    """Count growing and declining states, and measure the contraction that positive-only shares exclude."""
    rate = F.col("yoy_pct")
    expansion = F.sum("pos_yoy")
    contraction = F.sum(positive_part(-rate))
    return (
        build_growth_panel(rates)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            F.count_if(rate > 0).alias("growing"),
            F.count_if(rate == 0).alias("flat"),
            F.count_if(rate < 0).alias("declining"),
            F.count_if(rate.isNull()).alias("missing"),
            percent(F.count_if(rate > 0), F.count(rate)).alias("breadth_pct"),
            expansion.alias("pos_total"),
            contraction.alias("neg_total"),
            percent(contraction, expansion + contraction).alias("contraction_pct"),
        )
    )


def _share_within_group(keys: list[str]) -> Column:
    """Return each row's share of group growth. Assumes small groups, already aggregated by region or industry."""
    return F.try_divide("pos_yoy", F.sum("pos_yoy").over(Window.partitionBy(*keys)))
