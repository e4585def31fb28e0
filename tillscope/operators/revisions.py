"""Apply and analyze revisions that insert, update or withdraw values.

For each key, the most recently released revision takes precedence, with ties broken by the highest ID.
Arrival order and duplicate deliveries never affect the result, so every operator here is idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import month_of
from tillscope.functions.numbers import growth_pct
from tillscope.operators.periods import prefilter_by_months, split_by_months
from tillscope.schemas import LEVEL_KEY, MARKET_MONTH_KEY, RATE_KEY
from tillscope.skew import SkewSafeWindow, broadcast_if_small, skew_join

RELEASE_ORDER = ["released_at", "revision_id"]


def get_latest_revisions(revisions: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the latest revision per key. Using an aggregate allows map-side combining and streaming input."""
    payload = F.struct(*[name for name in revisions.columns if name not in key_cols])
    latest_revisions = revisions.groupBy(*key_cols).agg(
        F.max_by(payload, F.struct(*RELEASE_ORDER)).alias("winner")
    )
    return latest_revisions.select(*key_cols, "winner.*")


def apply_latest_revisions(
    fact: DataFrame, latest_revisions: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Upsert the latest revisions into ``fact``, replacing all rows of revised keys and deleting withdrawn keys.

    ``revision_id`` identifies the revision a row came from, and is null for unrevised rows.
    """
    unrevised = skew_join(fact, latest_revisions, key_cols, "left_anti").select(
        *fact.columns
    )
    upserts = latest_revisions.filter(~F.col("withdrawn")).select(
        *fact.columns, "revision_id"
    )
    return unrevised.unionByName(upserts, allowMissingColumns=True)


def get_rates_as_of_release(
    rates: DataFrame, revisions: DataFrame, release_month: str
) -> DataFrame:
    """Return the rates fact table as of the end of ``release_month`` (``YYYY-MM``)."""
    released = revisions.filter(month_of("released_at") <= release_month)
    affected, unaffected = split_by_months(rates, released)
    revised = apply_latest_revisions(
        affected, get_latest_revisions(released, RATE_KEY), RATE_KEY
    )
    return revised.unionByName(unaffected, allowMissingColumns=True)


def build_release_snapshots(rates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build a full snapshot of each market's rates at the end of every ``release_month`` in which it had revisions.

    A market without revisions gets one snapshot with a null month. Each row is assigned its validity
    interval before being exploded across releases, which avoids shuffling it once per release.
    Rows for months with no revisions are not shuffled at all.
    """
    dated_revisions = revisions.withColumn("since", month_of("released_at"))
    latest_per_release = get_latest_revisions(dated_revisions, [*RATE_KEY, "since"])
    versions = latest_per_release.withColumn(
        "until", F.lead("since").over(Window.partitionBy(*RATE_KEY).orderBy("since"))
    )
    first_revision_months = revisions.groupBy(*RATE_KEY).agg(
        month_of(F.min("released_at")).alias("until")
    )
    affected, unaffected = split_by_months(rates, revisions)
    all_versions = (
        skew_join(affected, first_revision_months.hint("merge"), RATE_KEY)
        .unionByName(unaffected, allowMissingColumns=True)
        .unionByName(versions.filter(~F.col("withdrawn")), allowMissingColumns=True)
    )
    releases = dated_revisions.groupBy("market_id").agg(
        F.collect_set("since").alias("releases")
    )
    release_month = F.col("release_month")
    return (
        skew_join(all_versions, broadcast_if_small(releases), ["market_id"])
        .withColumn("release_month", F.explode_outer("releases"))
        .filter(F.col("since").isNull() | (F.col("since") <= release_month))
        .filter(F.col("until").isNull() | (release_month < F.col("until")))
        .select(
            "market_id",
            "release_month",
            "date",
            "state",
            "region",
            "industry",
            "yoy_pct",
            "revision_id",
        )
    )


def build_rate_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of released rates, with each version's validity interval and rate change."""
    versions = revisions.select(
        "revision_id",
        *RATE_KEY,
        "yoy_pct",
        "withdrawn",
        "released_at",
        F.when(~F.col("withdrawn"), F.col("yoy_pct")).alias("stated_rate"),
    ).distinct()
    release_window = SkewSafeWindow(
        keys=RATE_KEY,
        order=RELEASE_ORDER,
        position="version_no",
        lags={"previous_rate": ("stated_rate", 1), "valid_to": ("released_at", -1)},
    )
    return release_window.add_to(versions, revisions.select(*RATE_KEY)).select(
        "revision_id",
        *RATE_KEY,
        "yoy_pct",
        "withdrawn",
        "version_no",
        F.col("released_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & ~F.col("withdrawn")).alias("is_current"),
        (F.col("stated_rate") - F.col("previous_rate")).alias("change_pp"),
    )


def compute_first_release_bias(revisions: DataFrame) -> DataFrame:
    """Measure the size and direction of rate changes from first to latest release, per market and industry.

    A key's first rate comes from its earliest non-withdrawn version with a non-null rate. A key is compared
    only if its current version is a later one that also has a rate. Means are taken over the compared keys,
    in percentage points, and are null if there are none. ``growth_flips`` counts keys with positive growth in
    only one of the two versions, which moves a state into or out of the positive-only shares. Both steps
    are aggregations, so a key may have any number of versions.
    """
    reported_rate = F.when(~F.col("withdrawn"), F.col("yoy_pct"))
    release_order = F.struct(*RELEASE_ORDER)
    version = F.struct("revision_id", "withdrawn", reported_rate.alias("rate"))
    first_and_last = revisions.groupBy(*RATE_KEY).agg(
        F.min_by(version, F.when(reported_rate.isNotNull(), release_order)).alias(
            "first"
        ),
        F.max_by(version, release_order).alias("last"),
    )
    first_rate = F.col("first.rate")
    last_rate = F.when(
        F.col("last.revision_id") != F.col("first.revision_id"), F.col("last.rate")
    )
    return first_and_last.groupBy("market_id", "industry").agg(
        F.count("*").alias("released_keys"),
        F.count_if("last.withdrawn").alias("withdrawn_keys"),
        F.count(last_rate).alias("compared_keys"),
        F.count_if(last_rate > first_rate).alias("raised"),
        F.count_if(last_rate < first_rate).alias("lowered"),
        F.count_if((last_rate > 0) != (first_rate > 0)).alias("growth_flips"),
        F.avg(last_rate - first_rate).alias("mean_change_pp"),
        F.avg(F.abs(last_rate - first_rate)).alias("mean_abs_change_pp"),
    )


def compute_level_revision_impact(levels: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute each revised month's totals before and after revisions, and its insert, update and delete counts."""
    stored_levels = (
        prefilter_by_months(levels, revisions)
        .groupBy(*LEVEL_KEY)
        .agg(F.sum("sales_amount").alias("stored"))
    )
    joined = stored_levels.join(
        get_latest_revisions(revisions, LEVEL_KEY), LEVEL_KEY, "full"
    )

    was_stored = F.col("stored").isNotNull()
    is_withdrawn = F.col("withdrawn")
    revised_amount = F.when(is_withdrawn.isNull(), F.col("stored")).when(
        ~is_withdrawn, F.col("sales_amount")
    )
    monthly_impact = joined.groupBy(*MARKET_MONTH_KEY).agg(
        F.sum("stored").alias("stored_total"),
        F.sum(revised_amount).alias("revised_total"),
        growth_pct(F.sum(revised_amount), F.sum("stored")).alias("change_pct"),
        F.count_if(~is_withdrawn & ~was_stored).alias("inserted"),
        F.count_if(~is_withdrawn & was_stored).alias("updated"),
        F.count_if(is_withdrawn & was_stored).alias("deleted"),
        F.count("revision_id").alias("winners"),
    )
    return monthly_impact.filter("winners > 0").drop("winners")
