"""Streaming monitors for rate revisions: concentration, data quality and delivery bursts.

Late revisions are always accepted, so no watermark is set.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope import schemas
from tillscope.functions.months import min_month, max_month
from tillscope.operators.concentration import top5_share
from tillscope.operators.periods import filter_by_market_months
from tillscope.operators.revisions import apply_latest_revisions, get_latest_revisions
from tillscope.schemas import MARKET_MONTH_KEY, RATE_KEY
from tillscope.settings import VALID_RATE_RANGE, RateRange
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.skew import broadcast_if_small
from tillscope.storage import join_path, staging
from tillscope.streaming.job import StreamJob, start_upserts

# Maximum gap between consecutive deliveries in the same burst.
BURST_GAP_MINUTES = 30

_SHARE_SCHEMA = (
    "market_id BIGINT, date STRING, state_count BIGINT, top5_share_pct DOUBLE"
)
_QUALITY_SCHEMA = (
    "market_id BIGINT, release_day STRING, revisions BIGINT, withdrawals BIGINT, late_rows BIGINT, "
    "null_rates BIGINT, out_of_range_rows BIGINT, missing_region_rows BIGINT"
)
_SLOT_SCHEMA = (
    "market_id BIGINT, slot TIMESTAMP_NTZ, first_received TIMESTAMP_NTZ, last_received TIMESTAMP_NTZ, "
    "revisions BIGINT, first_month STRING, last_month STRING"
)
_SLOT_KEY = ["market_id", "slot"]


def track_top5_share(
    rates: DataFrame, revisions: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the top-five share for each market and month in ``folder``.

    The large fact table is never rewritten. The latest revisions are stored alongside the KPI, and each
    micro-batch applies them to the fact rows for only the affected markets and months.
    """
    spark = rates.sparkSession
    share_table = RevisableTable(spark, folder, _SHARE_SCHEMA, MARKET_MONTH_KEY)
    share_table.seed(top5_share(rates))
    revision_table = RevisableTable(
        spark,
        join_path(folder, "winners"),
        schemas.TABLE_SCHEMAS["rate_revisions"],
        RATE_KEY,
    )

    def upsert(batch_df: DataFrame) -> None:
        revision_table.replace(batch_df, batch_df)
        with staging(spark) as stage:
            affected_keys = broadcast_if_small(
                batch_df.select(*MARKET_MONTH_KEY).distinct(), stage
            )
            base_rates = filter_by_market_months(rates, affected_keys)
            rate_revisions = filter_by_market_months(
                revision_table.read(), affected_keys
            )
            share_table.replace(
                affected_keys,
                top5_share(
                    apply_latest_revisions(base_rates, rate_revisions, RATE_KEY)
                ),
            )

    latest_revisions = get_latest_revisions(revisions, RATE_KEY)
    return StreamJob(
        start_upserts(latest_revisions, folder, upsert, interval), share_table.read
    )


def monitor_quality(
    revisions: DataFrame,
    folder: str,
    plausible: RateRange = VALID_RATE_RANGE,
    late_after_hours: int = 24,
    interval: str | None = None,
) -> StreamJob:
    """Count late, withdrawn, null-rate, out-of-range and null-region revisions per market and release day."""
    key_cols = ["market_id", "release_day"]
    not_withdrawn = ~F.col("withdrawn")
    table = RevisableTable(revisions.sparkSession, folder, _QUALITY_SCHEMA, key_cols)
    deadline = F.col("released_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    counts = (
        revisions.dropDuplicates(["revision_id"])
        .withColumn("release_day", F.col("released_at").cast("date").cast("string"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("revisions"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if(F.col("received_at") > deadline).alias("late_rows"),
            F.count_if(not_withdrawn & F.col("yoy_pct").isNull()).alias("null_rates"),
            F.count_if(not_withdrawn & ~plausible.contains(F.col("yoy_pct"))).alias(
                "out_of_range_rows"
            ),
            F.count_if(not_withdrawn & F.col("region").isNull()).alias(
                "missing_region_rows"
            ),
        )
    )

    def upsert(batch_df: DataFrame) -> None:
        table.replace(batch_df, batch_df)

    return StreamJob(start_upserts(counts, folder, upsert, interval), table.read)


def track_delivery_bursts(
    revisions: DataFrame,
    folder: str,
    gap_minutes: int = BURST_GAP_MINUTES,
    interval: str | None = None,
) -> StreamJob:
    """Sessionize each market's revisions into bursts separated by gaps longer than ``gap_minutes``.

    A session window would send all of a market's revisions to one task. Instead, they are pre-aggregated
    into tumbling windows (slots), which are merged into bursts on read. Each slot is ``gap_minutes`` long,
    so it cannot span two bursts.
    """
    table = RevisableTable(revisions.sparkSession, folder, _SLOT_SCHEMA, _SLOT_KEY)
    slots = (
        revisions.dropDuplicates(["revision_id"])
        .groupBy(
            "market_id",
            F.window("received_at", f"{gap_minutes} minutes")["start"].alias("slot"),
        )
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("revisions"),
            min_month().alias("first_month"),
            max_month().alias("last_month"),
        )
    )

    def upsert(batch_df: DataFrame) -> None:
        table.replace(batch_df, batch_df)

    query = start_upserts(slots, folder, upsert, interval)
    return StreamJob(query, lambda: read_bursts(table.spark, folder, gap_minutes))


def read_bursts(
    spark: SparkSession, folder: str, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Read the slots that :func:`track_delivery_bursts` writes to ``folder`` and merge them into bursts."""
    slots = RevisableTable(spark, folder, _SLOT_SCHEMA, _SLOT_KEY).read()
    market_window = Window.partitionBy("market_id").orderBy("slot")
    burst_cutoff = F.lag("last_received").over(market_window) + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        slots.withColumn("starts_burst", F.col("first_received") > burst_cutoff)
        .withColumn("burst", F.count_if("starts_burst").over(market_window))
        .groupBy("market_id", "burst")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("revisions").alias("revisions"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
        .drop("burst")
    )
